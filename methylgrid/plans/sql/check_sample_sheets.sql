-- uses: usable
SELECT s.sheet_row, s.sheet_name, s.sample_id,
       CASE WHEN coalesce(s.sample_id, '') = '' THEN 'no_name'
            WHEN coalesce(s.bedgraph_file_path, '') = '' THEN 'no_path'
            WHEN u.sheet_row IS NULL THEN 'repeated_name'
            ELSE 'ok' END AS status,
       u.sample_ord,
       coalesce(u.n_alike > 1 OR u.folded IN ('chr', 'start', 'end'), false) AS name_clash
FROM sample_sheets s
LEFT JOIN (
    SELECT *,
           translate(sample_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz') AS folded,
           count(*) OVER (PARTITION BY sheet_name, folded) AS n_alike
    FROM usable
) u ON s.sheet_row = u.sheet_row
