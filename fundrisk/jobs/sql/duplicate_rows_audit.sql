-- Continues report_stages.sql.
SELECT "table", rows, distinct_rows, rows - distinct_rows AS repeated_rows FROM (
SELECT 'trade_calendar' AS "table", (SELECT count(*) FROM trade_calendar) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_calendar)) AS distinct_rows
UNION ALL SELECT 'contracts', (SELECT count(*) FROM contracts), (SELECT count(*) FROM (SELECT DISTINCT * FROM contracts))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'daily_bars', (SELECT count(*) FROM daily_bars), (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_bars))
UNION ALL SELECT 'positions', (SELECT count(*) FROM positions), (SELECT count(*) FROM (SELECT DISTINCT * FROM positions))
UNION ALL SELECT 'balances', (SELECT count(*) FROM balances), (SELECT count(*) FROM (SELECT DISTINCT * FROM balances))
UNION ALL SELECT 'daily_pnl', (SELECT count(*) FROM daily_pnl), (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_pnl))
) d
