-- Continues report_stages.sql.
SELECT trade_day, pid, net_profit, fee,
       sum(net_profit) OVER (PARTITION BY pid ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_net_profit,
       sum(fee) OVER (PARTITION BY pid ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_fee
FROM (SELECT trade_day, pid, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit, sum(COALESCE(fee, 0)) AS fee, sum(COALESCE(margin, 0)) AS margin FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day, pid) a
