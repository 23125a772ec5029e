-- Continues report_stages.sql.
SELECT trade_day, CAST(h AS INTEGER) AS horizon_days, sum(gross * least(1, h * 0.2 * typical_volume / lots)) AS closable, sum(gross) AS gross_value,
       sum(gross * least(1, h * 0.2 * typical_volume / lots)) / sum(gross) AS share
FROM (SELECT trade_day, code, sum(COALESCE(total_pos, 0)) AS lots, sum(COALESCE(value, 0)) AS gross FROM valued GROUP BY trade_day, code)
JOIN (
    SELECT trade_day, code, avg(volume) OVER (PARTITION BY code ORDER BY trade_day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS typical_volume
    FROM (SELECT CAST(trade_day AS DATE) AS trade_day, code, max(volume) AS volume FROM daily_bars GROUP BY ALL)
) USING (trade_day, code), (VALUES (1), (5), (20)) AS horizons(h)
WHERE lots > 0
GROUP BY trade_day, h
