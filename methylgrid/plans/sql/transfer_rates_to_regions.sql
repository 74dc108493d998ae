-- uses: records, regions
WITH pairs AS (
    SELECT file_path, r.chrom, r.region_start, r.region_end, s.region_start AS source_start,
           s.region_end AS source_end, meth_rate,
           least(r.region_end, s.region_end) - greatest(r.region_start, s.region_start) AS shared
    FROM records s JOIN regions r
      ON s.chrom = r.chrom AND s.region_start < r.region_end AND r.region_start < s.region_end
    WHERE meth_rate IS NOT NULL AND s.region_start >= 0
)
SELECT file_path, chrom, region_start, region_end, source_start, source_end,
       shared / (region_end - region_start - shared + source_end - source_start) AS jaccard, meth_rate
FROM pairs
WHERE shared > 0 AND shared >= greatest(region_end - region_start, source_end - source_start) / 2
QUALIFY row_number() OVER (
    PARTITION BY file_path, chrom, region_start, region_end
    ORDER BY jaccard DESC, source_start, source_end
) = 1
