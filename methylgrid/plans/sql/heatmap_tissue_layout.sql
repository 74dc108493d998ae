-- uses: matches
SELECT sample_id, label, row_pos,
       coalesce(label <> lag(label) OVER (ORDER BY row_pos), false) AS is_boundary,
       min(row_pos) OVER (PARTITION BY label) AS first_row,
       count(*) OVER (PARTITION BY label) AS n_samples,
       first_row + n_samples / 2 - 0.5 AS anchor
FROM (
    SELECT sample_id, label, row_number() OVER (ORDER BY label, sample_id) - 1 AS row_pos
    FROM (SELECT DISTINCT sample_id, label FROM matches WHERE label NOT LIKE '%fetal%')
)
