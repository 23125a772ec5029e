-- Continues report_stages.sql.
SELECT trade_day, code, close FROM bars_t WHERE year(trade_day) BETWEEN 2016 AND 2018
