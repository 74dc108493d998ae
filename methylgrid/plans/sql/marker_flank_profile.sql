-- uses: markers, sites
SELECT label, direction,
       CASE WHEN site_start < region_start THEN -ceil((region_start - site_start) / 100)
            WHEN site_start >= region_end THEN 1 + floor((site_start - region_end) / 100)
            ELSE 0 END::INT AS band,
       count(*) AS n_pairs, avg(meth_rate) AS mean_rate
FROM markers m
JOIN sites s ON s.chrom = m.chrom
            AND site_start >= region_start - 1000 AND site_start < region_end + 1000
WHERE meth_rate IS NOT NULL
GROUP BY ALL
