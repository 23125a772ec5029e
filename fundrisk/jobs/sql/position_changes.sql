-- Continues report_stages.sql.
SELECT trade_day, pid, code, dir, lots,
       lag(trade_day) OVER w AS prev_day, lag(lots) OVER w AS prev_lots, lots - lag(lots) OVER w AS change
FROM (SELECT trade_day, pid, code, dir, sum(COALESCE(prev_pos, 0) + COALESCE(cur_pos, 0)) AS lots
      FROM pos_scan WHERE NOT (contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'))
      GROUP BY trade_day, pid, code, dir) l
WINDOW w AS (PARTITION BY pid, code, dir ORDER BY trade_day)
