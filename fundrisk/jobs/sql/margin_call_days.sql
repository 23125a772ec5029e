-- Continues report_stages.sql.
SELECT trade_day, pid, balance, required_margin, required_margin - balance AS shortfall
FROM (SELECT trade_day, pid, max(balance) AS balance FROM bal_scan WHERE balance IS NOT NULL GROUP BY trade_day, pid)
JOIN (
    SELECT trade_day, pid, sum(COALESCE(margin, 0)) AS required_margin
    FROM (SELECT trade_day, pid, code, max(margin) AS margin FROM valued GROUP BY trade_day, pid, code)
    GROUP BY trade_day, pid
) USING (trade_day, pid)
WHERE required_margin > balance
