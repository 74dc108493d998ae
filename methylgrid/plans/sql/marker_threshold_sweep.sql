-- uses: contrasts
SELECT max_missing_pct, threshold_pct,
       count(region_id) AS n_regions,
       count(*) FILTER (abs(diff) > threshold_pct / 100 + 1e-9) AS n_markers,
       count(*) FILTER (diff > threshold_pct / 100 + 1e-9) AS n_higher
FROM (
    SELECT * FROM unnest([0, 10, 20, 50]) AS m(max_missing_pct),
                  unnest([50, 60, 70, 80, 90]) AS t(threshold_pct)
)
LEFT JOIN contrasts ON missing <= max_missing_pct / 100
GROUP BY max_missing_pct, threshold_pct
