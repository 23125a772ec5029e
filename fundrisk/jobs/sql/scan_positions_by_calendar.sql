-- Continues report_stages.sql.
SELECT trade_day, pid, code, dir, prev_pos, cur_pos FROM pos_scan
