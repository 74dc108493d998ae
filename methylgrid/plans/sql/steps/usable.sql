-- The usable rows of every sample sheet.
SELECT sheet_name, sample_id,
       regexp_split_to_array(sample_id, '_[0-9]')[1] AS label,
       arg_min(bedgraph_file_path, sheet_row) AS file_path,
       min(sheet_row) AS sheet_row,
       row_number() OVER (PARTITION BY sheet_name ORDER BY min(sheet_row)) - 1 AS sample_ord
FROM sample_sheets
WHERE sample_id <> '' AND bedgraph_file_path <> ''
GROUP BY sheet_name, sample_id
