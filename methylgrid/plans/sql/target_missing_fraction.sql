-- uses: cells
SELECT chrom, region_start, region_end,
       count(*) AS n_target,
       count(*) - count(meth_rate) AS n_missing,
       n_missing / n_target AS missing_fraction,
       missing_fraction <= 0.1 AS passes
FROM cells
WHERE label = 'placenta'
GROUP BY chrom, region_start, region_end
