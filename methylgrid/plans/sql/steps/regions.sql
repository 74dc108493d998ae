-- uses: listed_regions
SELECT chrom, region_start, region_end, lo, hi, count(*) AS n_listed
FROM listed_regions
GROUP BY ALL
