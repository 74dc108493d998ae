-- uses: calls
SELECT sample_id, date_trunc('hour', called_at) AS hour_start, count(*) AS n_calls,
       sum(meth + unmeth)::BIGINT AS n_reads,
       CASE WHEN sum(meth + unmeth) > 0 THEN sum(meth) / sum(meth + unmeth) ELSE 0 END AS meth_rate
FROM calls
WHERE called_at IS NOT NULL
GROUP BY ALL
