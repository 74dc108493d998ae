-- Valid site calls, with a finite rate and the half-open range [lo, hi) in which each matches.
SELECT * REPLACE (CASE WHEN isfinite(meth_rate) THEN meth_rate END AS meth_rate),
       regexp_split_to_array(sample_id, '_[0-9]')[1] AS label,
       coalesce(meth_count, 0) AS meth,
       coalesce(unmeth_count, 0) AS unmeth,
       site_start - (site_start = site_end)::INT AS lo,
       site_end + (site_start = site_end)::INT AS hi
FROM site_calls
WHERE chrom IS NOT NULL AND site_start BETWEEN 0 AND site_end
