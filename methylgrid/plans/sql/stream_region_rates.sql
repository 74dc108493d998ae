-- uses: calls, regions
SELECT sample_id, r.chrom, region_start, region_end, count(*) AS n_calls,
       sum(meth)::BIGINT AS meth_total,
       sum(unmeth)::BIGINT AS unmeth_total,
       CASE WHEN sum(meth + unmeth) > 0 THEN sum(meth) / sum(meth + unmeth) ELSE 0 END AS meth_rate
FROM calls c JOIN regions r ON c.chrom = r.chrom AND c.lo < r.hi AND r.lo < c.hi
WHERE is_valid
GROUP BY ALL
