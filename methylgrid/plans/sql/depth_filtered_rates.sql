-- uses: matches
SELECT sample_id, chrom, region_start, region_end,
       count(*) AS n_sites, avg(meth + unmeth) AS mean_depth, avg(meth_rate) AS meth_rate
FROM matches
WHERE meth_rate IS NOT NULL AND meth + unmeth >= 10
GROUP BY ALL
HAVING count(*) >= 3
