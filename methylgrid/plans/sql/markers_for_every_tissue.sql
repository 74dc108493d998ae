-- uses: sample_rates, autosomes
WITH kept AS (SELECT * FROM sample_rates WHERE label NOT LIKE '%fetal%'),
tissues AS (SELECT label AS tissue, count(DISTINCT sample_id) AS n_samples FROM kept GROUP BY ALL)
SELECT tissue AS label, chrom, region_start, region_end,
       avg(meth_rate) FILTER (kept.label = tissue) AS target_mean,
       avg(meth_rate) FILTER (kept.label <> tissue) AS other_mean,
       abs(target_mean - other_mean) AS abs_diff
FROM tissues, kept SEMI JOIN autosomes USING (chrom)
GROUP BY tissue, n_samples, chrom, region_start, region_end
HAVING abs_diff > 0.8 + 1e-9 AND 10 * count(meth_rate) FILTER (kept.label = tissue) >= 9 * n_samples
