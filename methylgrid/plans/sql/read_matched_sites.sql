-- uses: text_lines
SELECT file_path, line_no, layout, f[5] AS chrom, n[6]::BIGINT AS region_start,
       n[7]::BIGINT AS region_end, n[2] AS site_start, n[3] AS site_end, n[4] AS meth_rate,
       NULL::DOUBLE AS meth_count, NULL::DOUBLE AS unmeth_count
FROM text_lines
WHERE layout = 'rate' AND NOT is_header AND opens_interval[5] AND fits[2] AND fits[3] AND fits[4]
UNION ALL
SELECT file_path, line_no, layout, f[7], n[8]::BIGINT, n[9]::BIGINT, n[2], n[3], NULL, n[5], n[6]
FROM text_lines
WHERE layout = 'count' AND NOT is_header AND opens_interval[7]
  AND fits[2] AND fits[3] AND fits[5] AND fits[6]
