-- Continues report_stages.sql.
SELECT * FROM account_daily
