-- Continues report_stages.sql.
SELECT p.trade_day, p.pid, p.code, p.dir, p.product, p.prev_pos + p.cur_pos AS total_pos, lc.close, lc.price_day,
       CAST(p.trade_day - lc.price_day AS INTEGER) AS stale_days,
       (p.prev_pos + p.cur_pos) * c.multiple * lc.close AS value,
       (p.prev_pos + p.cur_pos) * c.multiple * lc.close * r.margin_ratio AS margin
FROM fund_pos p
JOIN contracts_t c ON c.code = p.code
JOIN products_t r ON r.product = p.product
JOIN (
    SELECT k.trade_day, k.code, arg_max(b.close, b.bar_day) AS close, max(b.bar_day) AS price_day
    FROM (SELECT DISTINCT trade_day, code FROM fund_pos) k
    JOIN (SELECT CAST(trade_day AS DATE) AS bar_day, CAST(code AS VARCHAR) AS code, max(close) AS close
          FROM daily_bars WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY 1, 2) b
      ON b.code = k.code AND b.bar_day <= k.trade_day
    GROUP BY k.trade_day, k.code
) lc ON lc.trade_day = p.trade_day AND lc.code = p.code
