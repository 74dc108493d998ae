-- uses: text_lines
SELECT file_path, line_no, f[1] AS chrom, n[2]::BIGINT AS site_start, n[3]::BIGINT AS site_end,
       n[5] AS meth_count, n[6] AS unmeth_count
FROM text_lines
WHERE layout = 'bedgraph' AND NOT is_header AND opens_interval[1] AND fits[5] AND fits[6]
