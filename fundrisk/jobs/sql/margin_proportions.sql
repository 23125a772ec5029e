-- Continues report_stages.sql.
SELECT trade_day, stock_index_proportion, commodity_proportion FROM report
