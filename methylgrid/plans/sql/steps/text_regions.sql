-- uses: text_lines
SELECT DISTINCT f[1] AS chrom, n[2]::BIGINT AS region_start, n[3]::BIGINT AS region_end,
       region_start - (region_start = region_end)::INT AS lo,
       region_end + (region_start = region_end)::INT AS hi
FROM text_lines
WHERE layout = 'bed' AND NOT is_header AND opens_interval[1]
