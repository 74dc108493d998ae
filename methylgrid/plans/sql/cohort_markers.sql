-- uses: sample_rates, autosomes
SELECT chrom, region_start, region_end,
       avg(meth_rate) FILTER (label = 'placenta') AS target_mean,
       avg(meth_rate) FILTER (label <> 'placenta') AS other_mean,
       abs(target_mean - other_mean) AS abs_diff
FROM sample_rates SEMI JOIN autosomes USING (chrom)
WHERE label NOT LIKE '%fetal%'
GROUP BY chrom, region_start, region_end
HAVING abs_diff > 0.8 + 1e-9
   AND 10 * count(meth_rate) FILTER (label = 'placenta')
       >= 9 * (SELECT count(DISTINCT sample_id) FROM sample_rates WHERE label = 'placenta')
