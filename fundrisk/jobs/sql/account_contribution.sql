-- Continues report_stages.sql.
SELECT trade_day, pid, balance, balance / sum(balance) OVER d AS balance_share, margin / sum(margin) OVER d AS margin_share,
       net_profit / sum(net_profit) OVER d AS profit_share
FROM (SELECT trade_day, pid, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(net_profit, 0)) AS net_profit, sum(COALESCE(fee, 0)) AS fee, sum(COALESCE(margin, 0)) AS margin FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day, pid) a
WINDOW d AS (PARTITION BY trade_day)
