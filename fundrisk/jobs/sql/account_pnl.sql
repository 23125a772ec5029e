-- Continues report_stages.sql.
SELECT trade_day, pid, profit, fee FROM acct_pnl
