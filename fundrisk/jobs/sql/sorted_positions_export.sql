-- Continues report_stages.sql.
SELECT trade_day, pid, code, dir, prev_pos, cur_pos, product, multiple, margin_ratio, close, total_pos, value, margin
FROM valued ORDER BY trade_day, pid NULLS LAST, code NULLS LAST, dir NULLS LAST
