-- Continues report_stages.sql.
SELECT trade_day, balance, net_profit, stock_index_margin, commodity_margin, commodity_nn_value,
       stock_index_proportion, commodity_proportion, net_asset_value
FROM report ORDER BY trade_day
