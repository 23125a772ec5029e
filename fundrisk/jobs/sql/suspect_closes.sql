-- Continues report_stages.sql.
, closes AS (SELECT DISTINCT trade_day, code, close FROM daily_bars WHERE close > 0 AND NOT isnan(close)),
moves AS (
    SELECT trade_day, code, close, close / lag(close) OVER (PARTITION BY code ORDER BY trade_day) - 1 AS move, regexp_extract(code, '[a-zA-Z]+', 0) AS product
    FROM closes
),
families AS (
    SELECT trade_day, product, median(move) AS family_move FROM moves
    WHERE move IS NOT NULL AND product <> '' GROUP BY trade_day, product HAVING count(*) >= 3
)
SELECT trade_day, code, close, move, family_move,
       COALESCE((SELECT sum(v.value) FROM valued v WHERE v.trade_day = m.trade_day AND v.code = m.code), 0) AS gross_value
FROM moves m JOIN families USING (trade_day, product)
WHERE abs(move - family_move) > 0.03
