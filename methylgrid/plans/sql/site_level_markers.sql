-- uses: sites, autosomes
SELECT chrom, site_start,
       count(rate) FILTER (label <> 'placenta') AS n_other,
       avg(rate) FILTER (label = 'placenta') AS target_mean,
       avg(rate) FILTER (label <> 'placenta') AS other_mean,
       abs(target_mean - other_mean) AS abs_diff
FROM (SELECT sample_id, label, chrom, site_start, avg(meth_rate) AS rate FROM sites GROUP BY ALL)
SEMI JOIN autosomes USING (chrom)
WHERE label NOT LIKE '%fetal%'
GROUP BY chrom, site_start
HAVING abs_diff > 0.8 + 1e-9
   AND 10 * count(rate) FILTER (label = 'placenta')
       >= 9 * (SELECT count(DISTINCT sample_id) FROM sites WHERE label = 'placenta')
