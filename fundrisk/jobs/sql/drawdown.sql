-- Continues report_stages.sql.
SELECT trade_day, net_asset_value, peak, net_asset_value - peak AS drawdown,
       rn - max(CASE WHEN net_asset_value = peak THEN rn END) OVER (ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days_under
FROM (
    SELECT trade_day, net_asset_value, row_number() OVER (ORDER BY trade_day) AS rn,
           max(net_asset_value) OVER (ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM report
) x
