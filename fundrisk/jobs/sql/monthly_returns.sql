-- Continues report_stages.sql.
SELECT CAST(date_trunc('month', trade_day) AS DATE) AS month, sum(r) AS month_return,
       arg_max(net_asset_value, trade_day) AS end_nav, sum(net_profit) AS net_profit, count(*) AS days,
       arg_min(trade_day, (-r, trade_day)) AS best_day, arg_min(trade_day, (r, trade_day)) AS worst_day
FROM report GROUP BY 1
