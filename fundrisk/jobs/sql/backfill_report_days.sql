-- Continues report_stages.sql.
SELECT trade_day, balance, margin, net_profit, stock_index_margin, commodity_margin, r AS daily_return, net_asset_value
FROM report ORDER BY trade_day
