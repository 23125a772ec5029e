-- Continues report_stages.sql.
SELECT trade_day, CAST(rank AS INTEGER) AS rank, pid, gross, share
FROM (
    SELECT trade_day, pid, gross, gross / sum(gross) OVER (PARTITION BY trade_day) AS share,
           row_number() OVER (PARTITION BY trade_day ORDER BY gross DESC, pid) AS rank
    FROM (SELECT trade_day, pid,
                 sum(COALESCE(commodity_nn_value, 0) + COALESCE(if_long_value, 0) + COALESCE(if_short_value, 0)
                     + COALESCE(ih_long_value, 0) + COALESCE(ih_short_value, 0) + COALESCE(ic_long_value, 0)
                     + COALESCE(ic_short_value, 0)) AS gross
          FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day, pid) g
) x
WHERE rank <= 10
