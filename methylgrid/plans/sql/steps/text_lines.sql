-- Every line of text. Per field: its text `f`, its number `n`, whether it is a number or missing
-- (`fits`), and whether a valid interval starts there (`opens_interval`).
WITH split_lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content, string_split(content, chr(9)) AS f
    FROM (
        SELECT 'bedgraph' AS layout, * FROM bedgraph_lines
        UNION ALL BY NAME SELECT 'bed' AS layout, * FROM bed_lines
        UNION ALL BY NAME SELECT * FROM overlap_lines
    )
), typed_lines AS (
    SELECT *,
           list_transform(f, lambda x: CASE
               WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(x AS DOUBLE))
               THEN try_cast(x AS DOUBLE) END) AS n,
           list_transform(f, lambda x: list_contains([
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ], x)) AS absent
    FROM split_lines
)
SELECT layout, file_path, line_no, line_text, f, n,
       regexp_matches(content, '^($|#|track|browser)') AS is_header,
       list_transform(n, lambda x, i: x IS NOT NULL OR absent[i]) AS fits,
       list_transform(absent, lambda x, i: coalesce(
           NOT x AND n[i + 1] = floor(n[i + 1]) AND n[i + 2] = floor(n[i + 2])
           AND n[i + 1] BETWEEN 0 AND n[i + 2] AND n[i + 2] <= 2 ** 53, false)) AS opens_interval
FROM typed_lines
