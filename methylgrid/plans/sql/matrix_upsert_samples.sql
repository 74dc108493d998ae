-- uses: cells, usable, records
WITH incoming AS (
    SELECT sample_id, file_path FROM usable SEMI JOIN records USING (file_path)
    WHERE sheet_name = 'rates'
)
SELECT sample_id, chrom, region_start, region_end, meth_rate, 'kept' AS change
FROM cells ANTI JOIN incoming USING (sample_id)
UNION ALL
SELECT sample_id, chrom, region_start, region_end, meth_rate,
       CASE WHEN sample_id IN (SELECT sample_id FROM cells) THEN 'replaced' ELSE 'added' END
FROM (SELECT * FROM incoming, (SELECT DISTINCT chrom, region_start, region_end FROM cells))
LEFT JOIN records USING (file_path, chrom, region_start, region_end)
