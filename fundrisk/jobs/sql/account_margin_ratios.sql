-- Continues report_stages.sql.
SELECT trade_day, pid, balance,
       CASE WHEN balance IS NOT NULL THEN COALESCE(stock_index_margin, 0) / balance END AS stock_index_ratio,
       CASE WHEN balance IS NOT NULL THEN COALESCE(commodity_margin, 0) / balance END AS commodity_ratio,
       margin / balance AS used_ratio
FROM account_daily
