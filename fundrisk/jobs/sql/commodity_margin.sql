-- Continues report_stages.sql.
SELECT trade_day, pid, commodity_margin FROM m_cm
