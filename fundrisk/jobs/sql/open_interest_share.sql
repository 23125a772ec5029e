-- Continues report_stages.sql.
SELECT l.trade_day, l.code, l.long_lots, l.short_lots, o.open_interest,
       CAST(l.long_lots + l.short_lots AS DOUBLE) / o.open_interest AS share
FROM (SELECT trade_day, code,
             COALESCE(sum(COALESCE(prev_pos, 0) + COALESCE(cur_pos, 0)) FILTER (WHERE dir = 'Long'), 0) AS long_lots,
             COALESCE(sum(COALESCE(prev_pos, 0) + COALESCE(cur_pos, 0)) FILTER (WHERE dir = 'Short'), 0) AS short_lots
      FROM pos_scan WHERE NOT (contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'))
      GROUP BY trade_day, code) l
JOIN (SELECT CAST(trade_day AS DATE) AS trade_day, CAST(code AS VARCHAR) AS code, max(open_interest) AS open_interest
      FROM daily_bars GROUP BY 1, 2) o ON o.trade_day = l.trade_day AND o.code = l.code
