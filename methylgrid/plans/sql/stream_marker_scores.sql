-- uses: calls, markers
SELECT sample_id, called_at::DATE AS call_date,
       sum(meth + unmeth)::BIGINT AS n_reads,
       sum(CASE WHEN diff > 0 THEN meth ELSE unmeth END)::BIGINT AS placenta_like_reads,
       CASE WHEN n_reads > 0 THEN placenta_like_reads / n_reads END AS score
FROM calls c JOIN markers m ON c.chrom = m.chrom AND c.lo < m.hi AND m.lo < c.hi
WHERE c.is_valid AND m.is_valid AND called_at IS NOT NULL
GROUP BY sample_id, call_date
