-- Continues report_stages.sql.
SELECT trade_day, pid, stock_index_margin FROM m_sim
