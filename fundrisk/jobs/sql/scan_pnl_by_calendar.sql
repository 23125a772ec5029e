-- Continues report_stages.sql.
SELECT trade_day, pid, code, profit, fee FROM pnl_scan
