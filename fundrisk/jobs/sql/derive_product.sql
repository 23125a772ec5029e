-- Continues report_stages.sql.
SELECT DISTINCT CAST(code AS VARCHAR) AS code, regexp_extract(CAST(code AS VARCHAR), '[a-zA-Z]+', 0) AS product FROM positions
