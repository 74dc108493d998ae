-- The atlas in long form.
SELECT sample_id, chrom, region_start, region_end,
       concat_ws('-', chrom, region_start, region_end) AS region_id,
       regexp_split_to_array(sample_id, '_[0-9]')[1] AS label,
       CASE WHEN isfinite(cell) THEN cell END AS meth_rate
FROM (SELECT DISTINCT * FROM atlas_matrix)
UNPIVOT INCLUDE NULLS (cell FOR sample_id IN (COLUMNS(* EXCLUDE (chrom, region_start, region_end))))
