-- uses: sample_rates
SELECT label, chrom, region_start, region_end, count(*) AS n_samples,
       avg(meth_rate) AS mean_rate, min(meth_rate) AS min_rate, max(meth_rate) AS max_rate
FROM sample_rates
WHERE meth_rate IS NOT NULL
GROUP BY ALL
