-- uses: cells, autosomes
SELECT chrom, region_start, region_end,
       count(meth_rate) FILTER (label <> 'liver') AS n_other,
       avg(meth_rate) FILTER (label = 'liver') AS target_mean,
       avg(meth_rate) FILTER (label <> 'liver') AS other_mean,
       abs(target_mean - other_mean) AS abs_diff
FROM cells SEMI JOIN autosomes USING (chrom)
WHERE NOT regexp_matches(label, '^fetal_|placenta|_rep[0-9]+$')
GROUP BY chrom, region_start, region_end
HAVING abs_diff > 0.6 + 1e-9 AND avg((meth_rate IS NULL)::INT) FILTER (label = 'liver') <= 0.5
