-- Continues report_stages.sql.
SELECT pid, CAST(date_trunc('month', trade_day) AS DATE) AS month,
       COALESCE(sum(fee) FILTER (WHERE fee > 0), 0) AS charged,
       COALESCE(sum(fee) FILTER (WHERE fee < 0), 0) AS rebates,
       count(*) FILTER (WHERE raw_fee IS NULL) AS null_fee_lines,
       count(*) FILTER (WHERE isnan(raw_fee)) AS nan_fee_lines,
       count(*) FILTER (WHERE pnl_type = 'trade') AS trade_lines,
       COALESCE(sum(trade_count), 0) AS fills
FROM fund_pnl
GROUP BY 1, 2
