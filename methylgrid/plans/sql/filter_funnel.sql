-- uses: cells, contrasts, markers
WITH sizes AS (
    SELECT count(DISTINCT sample_id) AS n_all,
           count(DISTINCT sample_id) FILTER (label NOT LIKE '%fetal%') AS n_kept,
           count(DISTINCT region_id) AS n_input,
           (SELECT count(*) FROM contrasts WHERE missing <= 0.1) AS n_covered
    FROM cells
)
SELECT 0 AS stage_no, 'input' AS stage, n_all AS n_samples, n_input AS n_regions FROM sizes
UNION ALL SELECT 1, 'autosomes', n_all, (SELECT count(*) FROM contrasts) FROM sizes
UNION ALL SELECT 2, 'missing', n_all, n_covered FROM sizes
UNION ALL SELECT 3, 'labels', n_kept, n_covered FROM sizes
UNION ALL SELECT 4, 'markers', n_kept, (SELECT count(*) FROM markers) FROM sizes
