-- uses: markers, sites
WITH cohort AS (
    SELECT region_id, sample_id, label = 'placenta' AS is_target, avg(meth_rate) AS rate
    FROM markers m JOIN sites s ON s.chrom = m.chrom AND s.lo < m.hi AND m.lo < s.hi
    WHERE m.is_valid AND label NOT LIKE '%fetal%'
    GROUP BY ALL
)
SELECT chrom, region_start, region_end, diff AS atlas_diff,
       count(rate) FILTER (is_target) AS n_target,
       count(rate) FILTER (NOT is_target) AS n_other,
       avg(rate) FILTER (is_target) - avg(rate) FILTER (NOT is_target) AS cohort_diff,
       coalesce(sign(cohort_diff) = sign(diff) AND abs(cohort_diff) > 0.8 + 1e-9, false)
           AS replicated
FROM markers LEFT JOIN cohort USING (region_id)
GROUP BY chrom, region_start, region_end, diff
