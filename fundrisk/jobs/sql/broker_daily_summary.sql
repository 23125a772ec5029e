-- Continues report_stages.sql.
SELECT trade_day, broker, balance, margin, accounts, zero_balance_accounts,
       balance / sum(balance) OVER (PARTITION BY trade_day) AS share
FROM (
    SELECT trade_day, broker, sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(margin, 0)) AS margin,
           count(DISTINCT pid) AS accounts, count(DISTINCT pid) FILTER (WHERE balance = 0) AS zero_balance_accounts
    FROM fund_bal GROUP BY trade_day, broker
) g
