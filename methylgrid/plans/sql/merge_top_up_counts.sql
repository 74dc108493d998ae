-- uses: sites, calls, regions
SELECT sample_id, r.chrom, region_start, region_end,
       sum(meth)::BIGINT AS meth_total,
       sum(unmeth)::BIGINT AS unmeth_total,
       CASE WHEN sum(meth + unmeth) > 0 THEN sum(meth) / sum(meth + unmeth) ELSE 0 END AS meth_rate,
       CASE WHEN bool_and(is_old) THEN 'kept'
            WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (
    SELECT sample_id, chrom, lo, hi, meth, unmeth, true AS is_old FROM sites
    UNION ALL
    SELECT sample_id, chrom, lo, hi, meth, unmeth, false FROM calls WHERE is_valid
) s
JOIN regions r ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
GROUP BY ALL
