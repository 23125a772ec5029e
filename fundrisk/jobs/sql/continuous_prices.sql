WITH closes AS (
    SELECT trade_day, code, max(close) AS close, max(open_interest) AS open_interest
    FROM daily_bars WHERE close > 0 AND NOT isnan(close) GROUP BY trade_day, code
),
moves AS (
    SELECT *, close / lag(close) OVER (PARTITION BY code ORDER BY trade_day) - 1 AS move, regexp_extract(code, '[a-zA-Z]+', 0) AS product
    FROM closes
),
led AS (
    SELECT *, row_number() OVER (PARTITION BY trade_day, product ORDER BY open_interest DESC, code) AS place
    FROM moves WHERE move IS NOT NULL AND product <> ''
)
SELECT trade_day, product, code, close, move AS daily_return, 100 * exp(sum(ln(1 + move)) OVER history) AS price_index,
       COALESCE(code <> lag(code) OVER history, false) AS rolled
FROM led WHERE place = 1
WINDOW history AS (PARTITION BY product ORDER BY trade_day)
