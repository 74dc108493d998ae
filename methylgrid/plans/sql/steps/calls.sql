-- Each call once, with the half-open range [lo, hi) in which it matches if it is valid.
SELECT DISTINCT *,
       coalesce(meth_count, 0) AS meth,
       coalesce(unmeth_count, 0) AS unmeth,
       coalesce(chrom IS NOT NULL AND site_start BETWEEN 0 AND site_end, false) AS is_valid,
       site_start - (site_start = site_end)::INT AS lo,
       site_end + (site_start = site_end)::INT AS hi
FROM call_feed
