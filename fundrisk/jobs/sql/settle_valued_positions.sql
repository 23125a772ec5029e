-- Continues report_stages.sql.
SELECT p.trade_day, p.pid, p.code, p.dir, p.product, p.prev_pos + p.cur_pos AS total_pos, b.settle,
       (p.prev_pos + p.cur_pos) * c.multiple * b.settle AS value,
       (p.prev_pos + p.cur_pos) * c.multiple * b.settle * r.margin_ratio AS margin
FROM fund_pos p
JOIN contracts_t c ON c.code = p.code
JOIN products_t r ON r.product = p.product
JOIN bars_t b ON b.trade_day = p.trade_day AND b.code = p.code
