-- Continues report_stages.sql.
SELECT CAST(year(trade_day) AS INTEGER) AS year, sum(r) AS year_return, sum(net_profit) AS net_profit, sum(fee) AS fee,
       arg_max(net_asset_value, trade_day) AS end_nav, COALESCE(min(net_asset_value - peak), 0) AS max_drawdown,
       count(*) AS days
FROM (SELECT *, max(net_asset_value) OVER (ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
      FROM report) x
GROUP BY 1
