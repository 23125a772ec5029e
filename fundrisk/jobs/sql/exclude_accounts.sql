-- Continues report_stages.sql.
SELECT pid, contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've') AS excluded
FROM (SELECT CAST(pid AS VARCHAR) AS pid FROM positions UNION SELECT CAST(pid AS VARCHAR) FROM balances
      UNION SELECT CAST(pid AS VARCHAR) FROM daily_pnl) ids
WHERE pid IS NOT NULL
