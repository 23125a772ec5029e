-- Continues report_stages.sql.
SELECT trade_day, pnl_type, sum(COALESCE(profit, 0)) AS profit, sum(COALESCE(fee, 0)) AS fee,
       sum(COALESCE(profit, 0)) - sum(COALESCE(fee, 0)) AS net_profit, count(*) AS lines
FROM fund_pnl GROUP BY trade_day, pnl_type
