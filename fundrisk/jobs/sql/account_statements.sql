-- Continues report_stages.sql.
, days AS (
    SELECT trade_day, pid, max(balance) AS balance FROM fund_bal WHERE balance IS NOT NULL GROUP BY trade_day, pid
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', trade_day) AS DATE) AS month, pid
    FROM (SELECT trade_day, pid FROM days UNION ALL SELECT trade_day, pid FROM acct_pnl)
),
statements AS (
    SELECT m.month, m.pid,
           (SELECT max_by(d.balance, d.trade_day) FROM days d WHERE d.pid = m.pid AND d.trade_day < m.month) AS opening_balance,
           (SELECT COALESCE(sum(p.profit), 0) FROM acct_pnl p WHERE p.pid = m.pid AND date_trunc('month', p.trade_day) = m.month) AS profit,
           (SELECT COALESCE(sum(p.fee), 0) FROM acct_pnl p WHERE p.pid = m.pid AND date_trunc('month', p.trade_day) = m.month) AS fee,
           (SELECT max_by(d.balance, d.trade_day) FROM days d WHERE d.pid = m.pid AND d.trade_day < m.month + INTERVAL 1 MONTH) AS closing_balance
    FROM months m
)
SELECT month, pid, opening_balance, profit, fee, closing_balance - opening_balance - profit + fee AS flow, closing_balance FROM statements
