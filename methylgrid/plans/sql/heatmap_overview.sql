-- uses: cleaned
SELECT sample_id,
       (place * 256 // (SELECT count(DISTINCT region_id) FROM cleaned))::INT AS strip,
       label, count(*) AS n_regions, count(*) - count(meth_rate) AS n_missing,
       avg(meth_rate) AS mean_rate
FROM (
    SELECT *, dense_rank() OVER (ORDER BY chrom, region_start, region_end) - 1 AS place FROM cleaned
)
GROUP BY 1, 2, 3
