-- Valid rows of the region list, with the half-open range [lo, hi) in which each matches.
SELECT *,
       region_start - (region_start = region_end)::INT AS lo,
       region_end + (region_start = region_end)::INT AS hi
FROM dmr_regions
WHERE chrom IS NOT NULL AND region_start BETWEEN 0 AND region_end
