-- uses: markers
SELECT chrom, region_start, region_end, region_id,
       row_number() OVER (ORDER BY chrom, region_start, region_end) - 1 AS line_pos
FROM markers
