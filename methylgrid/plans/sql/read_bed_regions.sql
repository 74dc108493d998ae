-- uses: text_lines
SELECT line_no, f[1] AS chrom, n[2]::BIGINT AS region_start, n[3]::BIGINT AS region_end,
       f[4:] AS extra
FROM text_lines
WHERE layout = 'bed' AND NOT is_header AND opens_interval[1]
