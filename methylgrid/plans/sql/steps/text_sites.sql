-- uses: text_lines
SELECT file_path, line_no, f[1] AS chrom, n[2]::BIGINT AS site_start, n[3]::BIGINT AS site_end,
       n[4] AS meth_rate,
       site_start - (site_start = site_end)::INT AS lo,
       site_end + (site_start = site_end)::INT AS hi
FROM text_lines
WHERE layout = 'bedgraph' AND NOT is_header AND opens_interval[1] AND fits[4]
