-- uses: markers
WITH flagged AS (
    SELECT *, coalesce(region_start > 1000 + max(region_end) OVER (
        PARTITION BY chrom, direction ORDER BY region_start, region_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM markers
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY chrom, direction ORDER BY region_start, region_end) AS block_no
    FROM flagged
)
SELECT chrom, direction, min(region_start) AS block_start, max(region_end) AS block_end,
       count(*) AS n_markers, max(abs(diff)) AS max_abs_diff
FROM numbered
GROUP BY chrom, direction, block_no
