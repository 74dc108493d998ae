-- uses: contrasts
SELECT chrom, region_start, region_end, n_target, n_other, target_mean, other_mean,
       abs(diff) AS abs_diff, coalesce(abs(diff) > 0.8 + 1e-9, false) AS is_marker
FROM contrasts
WHERE missing <= 0.1
