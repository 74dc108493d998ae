-- uses: cells, autosomes
-- Placenta against the other non-fetal samples, in every autosomal atlas region.
SELECT chrom, region_start, region_end, region_id,
       avg((meth_rate IS NULL)::INT) FILTER (label = 'placenta') AS missing,
       count(meth_rate) FILTER (label = 'placenta') AS n_target,
       count(meth_rate) FILTER (label <> 'placenta') AS n_other,
       avg(meth_rate) FILTER (label = 'placenta') AS target_mean,
       avg(meth_rate) FILTER (label <> 'placenta') AS other_mean,
       target_mean - other_mean AS diff
FROM cells SEMI JOIN autosomes USING (chrom)
WHERE label NOT LIKE '%fetal%'
GROUP BY chrom, region_start, region_end, region_id
