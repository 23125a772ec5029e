-- Continues report_stages.sql.
, held AS (SELECT * FROM valued WHERE value IS NOT NULL AND NOT isnan(value)),
pairs AS (
    SELECT trade_day, lag(trade_day) OVER (ORDER BY trade_day) AS before FROM (SELECT DISTINCT trade_day FROM held)
),
by_product AS (SELECT trade_day, product, sum(value) AS value FROM held GROUP BY trade_day, product),
by_code AS (
    SELECT trade_day, product, code, sum(total_pos) AS lots, max(multiple) AS multiple, max(close) AS close FROM held GROUP BY trade_day, product, code
),
changes AS (
    SELECT p.trade_day, k.product,
           COALESCE((SELECT value FROM by_product b WHERE b.trade_day = p.before AND b.product = k.product), 0) AS previous_value,
           COALESCE((SELECT value FROM by_product b WHERE b.trade_day = p.trade_day AND b.product = k.product), 0) AS gross_value
    FROM pairs p JOIN (SELECT DISTINCT product FROM by_product) k ON true
    WHERE p.before IS NOT NULL AND EXISTS (SELECT 1 FROM by_product b WHERE b.product = k.product AND b.trade_day IN (p.trade_day, p.before))
),
prices AS (
    SELECT p.trade_day, a.product, sum(b.lots * b.multiple * (a.close - b.close)) AS price_effect
    FROM pairs p JOIN by_code a ON a.trade_day = p.trade_day JOIN by_code b ON b.trade_day = p.before AND b.code = a.code
    GROUP BY p.trade_day, a.product
)
SELECT trade_day, product, previous_value, gross_value, gross_value - previous_value AS change, COALESCE(price_effect, 0) AS price_effect,
       gross_value - previous_value - COALESCE(price_effect, 0) AS lots_effect
FROM changes LEFT JOIN prices USING (trade_day, product)
