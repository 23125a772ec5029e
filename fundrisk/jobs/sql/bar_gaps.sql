-- Continues report_stages.sql.
SELECT code, count(*) AS listed_days,
       count(*) FILTER (WHERE NOT has_bar) AS missing_days,
       count(*) FILTER (WHERE has_bar AND NOT has_close) AS null_close_days,
       min(trade_day) FILTER (WHERE NOT has_bar) AS first_missing
FROM (
    SELECT l.code, l.trade_day, b.code IS NOT NULL AS has_bar, COALESCE(b.has_close, FALSE) AS has_close
    FROM (
        SELECT DISTINCT c.code, d.trade_day
        FROM (SELECT CAST(code AS VARCHAR) AS code, list_day, expire_day FROM contracts) c
        JOIN (SELECT DISTINCT CAST(trade_day AS DATE) AS trade_day FROM trade_calendar
              WHERE product = 'busyhour' AND exchange = 'SESH'
                AND trade_day <= (SELECT max(trade_day) FROM daily_bars)) d
          ON d.trade_day BETWEEN c.list_day AND c.expire_day
    ) l
    LEFT JOIN (SELECT CAST(trade_day AS DATE) AS trade_day, CAST(code AS VARCHAR) AS code,
                      bool_or(close IS NOT NULL) AS has_close
               FROM daily_bars GROUP BY 1, 2) b
      ON b.trade_day = l.trade_day AND b.code = l.code
) x
GROUP BY code
HAVING count(*) FILTER (WHERE NOT has_bar) > 0 OR count(*) FILTER (WHERE has_bar AND NOT has_close) > 0
