-- Continues report_stages.sql.
SELECT trade_day, net_profit / balance AS raw_return,
       CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END AS daily_return
FROM (SELECT trade_day, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit
      FROM bal_pnl WHERE trade_day IS NOT NULL GROUP BY trade_day) t
