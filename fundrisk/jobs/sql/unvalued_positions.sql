-- Continues report_stages.sql.
SELECT trade_day, pid, code, dir, product,
       CASE WHEN code NOT IN (SELECT code FROM contracts_t WHERE code IS NOT NULL) THEN 'no_contract'
            WHEN product NOT IN (SELECT product FROM products_t WHERE product IS NOT NULL) THEN 'no_product'
            ELSE 'no_bar' END AS reason
FROM fund_pos p
WHERE code NOT IN (SELECT code FROM contracts_t WHERE code IS NOT NULL)
   OR product NOT IN (SELECT product FROM products_t WHERE product IS NOT NULL)
   OR NOT EXISTS (SELECT 1 FROM bars_t b WHERE b.trade_day = p.trade_day AND b.code = p.code)
