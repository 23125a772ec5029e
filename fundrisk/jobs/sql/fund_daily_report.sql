-- Continues report_stages.sql.
SELECT trade_day, balance, margin, profit, fee, net_profit, stock_index_margin, commodity_margin, commodity_nn_value,
       commodity_long_value, commodity_short_value, commodity_net_value, if_long_value, if_short_value, if_value,
       ih_long_value, ih_short_value, ih_value, ic_long_value, ic_short_value, ic_value, stock_index_proportion, commodity_proportion, net_asset_value
FROM report ORDER BY trade_day
