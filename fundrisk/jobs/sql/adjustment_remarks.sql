-- Continues report_stages.sql.
SELECT trade_day, pid, code, pnl_type, profit, fee,
       CASE WHEN contains(lower(remark), 'correction') THEN 'correction'
            WHEN contains(lower(remark), 'reversal') THEN 'reversal'
            ELSE 'manual' END AS matched,
       CAST(length(remark) AS INTEGER) AS remark_chars
FROM pnl_scan
WHERE NOT COALESCE(contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'), FALSE)
  AND remark IS NOT NULL
  AND (contains(lower(remark), 'correction') OR contains(lower(remark), 'reversal') OR contains(lower(remark), 'manual'))
