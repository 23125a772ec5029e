-- Continues report_stages.sql.
SELECT trade_day, pid, code, e.expected, r.reported, r.reported - e.expected AS diff
FROM (
    SELECT v.trade_day, v.pid, v.code,
           sum(CASE WHEN v.dir = 'Long' THEN 1.0 ELSE -1.0 END * v.prev_pos * v.multiple * (v.close - pc.prev_close)) AS expected
    FROM valued v
    LEFT JOIN (
        SELECT trade_day, code, lag(close) OVER (PARTITION BY code ORDER BY trade_day) AS prev_close
        FROM (SELECT CAST(trade_day AS DATE) AS trade_day, CAST(code AS VARCHAR) AS code, max(close) AS close
              FROM daily_bars WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY 1, 2) c
    ) pc ON pc.trade_day = v.trade_day AND pc.code = v.code
    WHERE v.dir IN ('Long', 'Short')
    GROUP BY v.trade_day, v.pid, v.code
) e
FULL OUTER JOIN (
    SELECT trade_day, pid, code, sum(COALESCE(profit, 0)) AS reported
    FROM fund_pnl WHERE pnl_type = 'mtm' GROUP BY trade_day, pid, code
) r USING (trade_day, pid, code)
