-- Continues report_stages.sql.
SELECT trade_day, pid, commodity_long_value, commodity_short_value, commodity_long_value - commodity_short_value AS commodity_net_value
FROM (SELECT DISTINCT trade_day, pid FROM valued WHERE product NOT IN ('if', 'ih', 'ic')) k
LEFT JOIN m_cl USING (trade_day, pid)
LEFT JOIN m_cs USING (trade_day, pid)
