-- uses: calls, regions
WITH running AS (
    SELECT sample_id, r.chrom, region_start, region_end, called_at AS reached_at,
           (sum(meth + unmeth) OVER so_far)::BIGINT AS n_reads,
           sum(meth) OVER so_far / n_reads AS meth_rate
    FROM calls c JOIN regions r ON c.chrom = r.chrom AND c.lo < r.hi AND r.lo < c.hi
    WHERE is_valid AND called_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY sample_id, r.chrom, region_start, region_end ORDER BY called_at)
)
SELECT * FROM running
WHERE n_reads >= 30
QUALIFY row_number() OVER (
    PARTITION BY sample_id, chrom, region_start, region_end ORDER BY reached_at) = 1
