-- Continues report_stages.sql.
SELECT trade_day, pid, commodity_nn_value FROM m_nn
