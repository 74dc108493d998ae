-- uses: text_lines
SELECT file_path, line_no, line_text,
       CASE WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN NOT opens_interval[1] THEN 'bad_interval'
            WHEN NOT fits[4] THEN 'bad_rate' END AS reason
FROM text_lines
WHERE layout = 'bedgraph' AND NOT is_header AND reason IS NOT NULL
