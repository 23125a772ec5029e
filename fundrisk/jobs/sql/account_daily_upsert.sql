-- Continues report_stages.sql.
SELECT trade_day, pid, balance, margin, net_profit, stock_index_margin, commodity_margin, commodity_nn_value,
       commodity_net_value
FROM account_daily
