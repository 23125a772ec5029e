-- Shared definitions, written independently of the Spark code: report days, the
-- calendar's feed rows typed, valued positions, and the account-day table built with one
-- grouping and one full outer join per measure.
WITH
report_days AS (
    SELECT DISTINCT CAST(trade_day AS DATE) AS trade_day
    FROM trade_calendar
    WHERE product = 'busyhour' AND exchange = 'SESH'
      AND year(trade_day) * 10000 + month(trade_day) * 100 + day(trade_day) > 20180101
),
file_days AS (
    SELECT CAST(year(trade_day) * 10000 + month(trade_day) * 100 + day(trade_day) AS INTEGER) AS tdate
    FROM report_days
),
pos_scan AS (
    SELECT CAST(trade_day AS DATE) AS trade_day, CAST(pid AS VARCHAR) AS pid, CAST(code AS VARCHAR) AS code,
           CAST(dir AS VARCHAR) AS dir, CAST(prev_pos AS BIGINT) AS prev_pos, CAST(cur_pos AS BIGINT) AS cur_pos,
           CAST(hedge_flag AS VARCHAR) AS hedge_flag, file_tdate
    FROM positions
    WHERE file_tdate IN (SELECT tdate FROM file_days)
),
bal_scan AS (
    SELECT CAST(strptime(CAST(trade_day AS VARCHAR), '%Y%m%d') AS DATE) AS trade_day, CAST(pid AS VARCHAR) AS pid,
           CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
           CASE WHEN isnan(occupied) THEN NULL ELSE occupied END AS margin,
           CAST(broker AS VARCHAR) AS broker, file_tdate
    FROM balances
    WHERE file_tdate IN (SELECT tdate FROM file_days)
),
pnl_scan AS (
    SELECT CAST(COALESCE(try_strptime(CAST(trade_day AS VARCHAR), '%Y%m%d'),
                         try_strptime(CAST(trade_day AS VARCHAR), '%Y-%m-%d')) AS DATE) AS trade_day,
           CAST(pid AS VARCHAR) AS pid, CAST(code AS VARCHAR) AS code,
           CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit,
           CASE WHEN isnan(fee) THEN NULL ELSE fee END AS fee,
           fee AS raw_fee, CAST(pnl_type AS VARCHAR) AS pnl_type, trade_count, CAST(remark AS VARCHAR) AS remark,
           file_tdate
    FROM daily_pnl
    WHERE file_tdate IN (SELECT tdate FROM file_days)
),
contracts_t AS (
    SELECT CAST(code AS VARCHAR) AS code, CASE WHEN isnan(multiple) THEN NULL ELSE multiple END AS multiple
    FROM contracts
),
products_t AS (
    SELECT CAST(product AS VARCHAR) AS product,
           CASE WHEN isnan(margin_ratio) THEN NULL ELSE margin_ratio END AS margin_ratio
    FROM products
),
bars_t AS (
    SELECT CAST(trade_day AS DATE) AS trade_day, CAST(code AS VARCHAR) AS code,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(settle) THEN NULL ELSE settle END AS settle
    FROM daily_bars
),
fund_pos AS (
    SELECT *, regexp_extract(code, '[a-zA-Z]+', 0) AS product
    FROM pos_scan
    WHERE NOT (contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'))
),
valued AS (
    SELECT p.trade_day, p.pid, p.code, p.dir, p.prev_pos, p.cur_pos, p.product, c.multiple, r.margin_ratio, b.close,
           p.prev_pos + p.cur_pos AS total_pos,
           (p.prev_pos + p.cur_pos) * c.multiple * b.close AS value,
           (p.prev_pos + p.cur_pos) * c.multiple * b.close * r.margin_ratio AS margin,
           p.hedge_flag
    FROM fund_pos p
    JOIN contracts_t c ON c.code = p.code
    JOIN products_t r ON r.product = p.product
    JOIN bars_t b ON b.trade_day = p.trade_day AND b.code = p.code
),
fund_pnl AS (
    SELECT * FROM pnl_scan
    WHERE NOT COALESCE(contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'), FALSE)
      AND trade_day IS NOT NULL AND pid IS NOT NULL
),
acct_pnl AS (
    SELECT trade_day, pid, sum(COALESCE(profit, 0)) AS profit, sum(COALESCE(fee, 0)) AS fee
    FROM fund_pnl
    GROUP BY trade_day, pid
),
fund_bal AS (
    SELECT * FROM bal_scan WHERE NOT (contains(pid, '_') OR contains(pid, '-') OR contains(pid, 've'))
),
bal_pnl_all AS (
    SELECT trade_day, pid, balance, margin, profit, fee
    FROM (SELECT trade_day, pid, balance, margin FROM fund_bal) b
    FULL OUTER JOIN acct_pnl USING (trade_day, pid)
),
bal_pnl AS (
    SELECT trade_day, pid, balance, margin, profit, fee, profit - fee AS net_profit
    FROM bal_pnl_all
    WHERE balance IS NULL OR balance <> 0
),
idx_code AS (
    SELECT trade_day, pid, code, max(margin) AS m FROM valued
    WHERE product IN ('if', 'ih', 'ic') GROUP BY trade_day, pid, code
),
m_sim AS (SELECT trade_day, pid, sum(COALESCE(m, 0)) AS stock_index_margin FROM idx_code GROUP BY trade_day, pid),
com_code AS (
    SELECT trade_day, pid, code, max(margin) AS m FROM valued
    WHERE product NOT IN ('if', 'ih', 'ic') GROUP BY trade_day, pid, code
),
m_cm AS (SELECT trade_day, pid, sum(COALESCE(m, 0)) AS commodity_margin FROM com_code GROUP BY trade_day, pid),
m_nn AS (
    SELECT trade_day, pid, sum(COALESCE(value, 0)) AS commodity_nn_value FROM valued
    WHERE product NOT IN ('if', 'ih', 'ic') GROUP BY trade_day, pid
),
m_cl AS (
    SELECT trade_day, pid, sum(COALESCE(value, 0)) AS commodity_long_value FROM valued
    WHERE product NOT IN ('if', 'ih', 'ic') AND dir = 'Long' GROUP BY trade_day, pid
),
m_cs AS (
    SELECT trade_day, pid, sum(COALESCE(value, 0)) AS commodity_short_value FROM valued
    WHERE product NOT IN ('if', 'ih', 'ic') AND dir = 'Short' GROUP BY trade_day, pid
),
m_ifl AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS if_long_value FROM valued WHERE product = 'if' AND dir = 'Long' GROUP BY trade_day, pid),
m_ifs AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS if_short_value FROM valued WHERE product = 'if' AND dir = 'Short' GROUP BY trade_day, pid),
m_ihl AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS ih_long_value FROM valued WHERE product = 'ih' AND dir = 'Long' GROUP BY trade_day, pid),
m_ihs AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS ih_short_value FROM valued WHERE product = 'ih' AND dir = 'Short' GROUP BY trade_day, pid),
m_icl AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS ic_long_value FROM valued WHERE product = 'ic' AND dir = 'Long' GROUP BY trade_day, pid),
m_ics AS (SELECT trade_day, pid, sum(COALESCE(value, 0)) AS ic_short_value FROM valued WHERE product = 'ic' AND dir = 'Short' GROUP BY trade_day, pid),
account_daily AS (
    SELECT trade_day, pid, balance, margin, profit, fee, net_profit, stock_index_margin, commodity_margin,
           commodity_nn_value, commodity_long_value, commodity_short_value,
           commodity_long_value - commodity_short_value AS commodity_net_value,
           if_long_value, if_short_value, if_long_value - if_short_value AS if_value,
           ih_long_value, ih_short_value, ih_long_value - ih_short_value AS ih_value,
           ic_long_value, ic_short_value, ic_long_value - ic_short_value AS ic_value
    FROM bal_pnl
    FULL OUTER JOIN m_sim USING (trade_day, pid)
    FULL OUTER JOIN m_cm USING (trade_day, pid)
    FULL OUTER JOIN m_nn USING (trade_day, pid)
    FULL OUTER JOIN m_cl USING (trade_day, pid)
    FULL OUTER JOIN m_cs USING (trade_day, pid)
    FULL OUTER JOIN m_ifl USING (trade_day, pid)
    FULL OUTER JOIN m_ifs USING (trade_day, pid)
    FULL OUTER JOIN m_ihl USING (trade_day, pid)
    FULL OUTER JOIN m_ihs USING (trade_day, pid)
    FULL OUTER JOIN m_icl USING (trade_day, pid)
    FULL OUTER JOIN m_ics USING (trade_day, pid)
),
totals AS (
    SELECT trade_day,
           sum(COALESCE(balance, 0)) AS balance, sum(COALESCE(margin, 0)) AS margin,
           sum(COALESCE(profit, 0)) AS profit, sum(COALESCE(fee, 0)) AS fee,
           sum(COALESCE(net_profit, 0)) AS net_profit,
           sum(COALESCE(stock_index_margin, 0)) AS stock_index_margin,
           sum(COALESCE(commodity_margin, 0)) AS commodity_margin,
           sum(COALESCE(commodity_nn_value, 0)) AS commodity_nn_value,
           sum(COALESCE(commodity_long_value, 0)) AS commodity_long_value,
           sum(COALESCE(commodity_short_value, 0)) AS commodity_short_value,
           sum(COALESCE(commodity_net_value, 0)) AS commodity_net_value,
           sum(COALESCE(if_long_value, 0)) AS if_long_value, sum(COALESCE(if_short_value, 0)) AS if_short_value,
           sum(COALESCE(if_value, 0)) AS if_value,
           sum(COALESCE(ih_long_value, 0)) AS ih_long_value, sum(COALESCE(ih_short_value, 0)) AS ih_short_value,
           sum(COALESCE(ih_value, 0)) AS ih_value,
           sum(COALESCE(ic_long_value, 0)) AS ic_long_value, sum(COALESCE(ic_short_value, 0)) AS ic_short_value,
           sum(COALESCE(ic_value, 0)) AS ic_value
    FROM account_daily
    WHERE trade_day IS NOT NULL
    GROUP BY trade_day
),
report AS (
    SELECT *,
           stock_index_margin / balance AS stock_index_proportion,
           commodity_margin / balance AS commodity_proportion,
           1 + sum(CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END)
               OVER (ORDER BY trade_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net_asset_value,
           CASE WHEN isnan(net_profit / balance) THEN 0.0 ELSE net_profit / balance END AS r
    FROM totals
)
