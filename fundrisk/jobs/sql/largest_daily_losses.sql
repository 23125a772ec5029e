-- Continues report_stages.sql.
SELECT CAST(row_number() OVER (ORDER BY net_profit, trade_day, pid) AS INTEGER) AS rank, trade_day, pid, net_profit, balance,
       net_profit / balance AS loss_ratio
FROM (SELECT trade_day, pid, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit, sum(COALESCE(fee, 0)) AS fee, sum(COALESCE(margin, 0)) AS margin FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day, pid) a
WHERE net_profit < 0
ORDER BY net_profit, trade_day, pid
LIMIT 20
