-- uses: sites
SELECT sample_id, chrom, k * 10000 AS region_start, (k + 1) * 10000 AS region_end,
       count(*) AS n_sites,
       avg(meth_rate) AS mean_rate,
       if(sum(meth + unmeth) > 0, sum(meth) / sum(meth + unmeth), 0) AS pooled_rate
FROM (
    SELECT *, unnest(generate_series(greatest(lo, 0) // 10000, (hi - 1) // 10000)) AS k FROM sites
)
GROUP BY ALL
