SELECT DISTINCT * REPLACE (CASE WHEN isfinite(meth_rate) THEN meth_rate END AS meth_rate)
FROM rate_records
