-- uses: sample_rates, autosomes
SELECT chrom, region_start, region_end,
       avg(meth_rate) FILTER (is_target) - avg(meth_rate) FILTER (NOT is_target) AS rate_diff,
       avg(pooled_rate) FILTER (is_target) - avg(pooled_rate) FILTER (NOT is_target) AS count_diff,
       coalesce(abs(rate_diff) > 0.8 + 1e-9, false)
           AND 10 * count(meth_rate) FILTER (is_target) >= 9 * n_targets AS in_rate,
       coalesce(abs(count_diff) > 0.8 + 1e-9, false)
           AND 10 * count(*) FILTER (is_target) >= 9 * n_targets AS in_count
FROM (SELECT count(DISTINCT sample_id) AS n_targets FROM sample_rates WHERE label = 'placenta'),
     (SELECT *, label = 'placenta' AS is_target FROM sample_rates SEMI JOIN autosomes USING (chrom))
WHERE label NOT LIKE '%fetal%'
GROUP BY chrom, region_start, region_end, n_targets
HAVING in_rate OR in_count
