-- Continues report_stages.sql.
SELECT trade_day, pid, margin, computed, margin - computed AS diff, computed / margin AS ratio
FROM (SELECT trade_day, pid, margin,
             CASE WHEN stock_index_margin IS NULL AND commodity_margin IS NULL THEN NULL
                  ELSE COALESCE(stock_index_margin, 0) + COALESCE(commodity_margin, 0) END AS computed
      FROM account_daily) a
WHERE margin IS NOT NULL OR computed IS NOT NULL
