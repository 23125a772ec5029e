-- Continues report_stages.sql.
SELECT trade_day, pid, balance, margin FROM bal_scan
