-- Continues report_stages.sql.
SELECT trade_day, balance, margin, profit, fee, net_profit, stock_index_margin, commodity_margin, commodity_nn_value,
       commodity_long_value, commodity_short_value, hedged_commodity AS commodity_net_value,
       if_long_value, if_short_value, hedged_if AS if_value, ih_long_value, ih_short_value, hedged_ih AS ih_value,
       ic_long_value, ic_short_value, hedged_ic AS ic_value, stock_index_proportion, commodity_proportion, net_asset_value
FROM report
JOIN (
    SELECT trade_day,
           sum(CASE WHEN commodity_long_value IS NULL AND commodity_short_value IS NULL THEN 0
                    ELSE COALESCE(commodity_long_value, 0) - COALESCE(commodity_short_value, 0) END) AS hedged_commodity,
           sum(CASE WHEN if_long_value IS NULL AND if_short_value IS NULL THEN 0
                    ELSE COALESCE(if_long_value, 0) - COALESCE(if_short_value, 0) END) AS hedged_if,
           sum(CASE WHEN ih_long_value IS NULL AND ih_short_value IS NULL THEN 0
                    ELSE COALESCE(ih_long_value, 0) - COALESCE(ih_short_value, 0) END) AS hedged_ih,
           sum(CASE WHEN ic_long_value IS NULL AND ic_short_value IS NULL THEN 0
                    ELSE COALESCE(ic_long_value, 0) - COALESCE(ic_short_value, 0) END) AS hedged_ic
    FROM account_daily WHERE trade_day IS NOT NULL GROUP BY trade_day
) h USING (trade_day)
ORDER BY trade_day
