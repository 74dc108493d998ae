-- uses: usable, records, regions
SELECT sample_id, file_path,
       count(records.chrom) = 0 AS skipped,
       count(records.chrom) AS n_records,
       count(n_listed) AS n_aligned,
       count(records.chrom) - count(n_listed) AS n_unlisted,
       count(meth_rate) FILTER (n_listed > 0) AS n_values
FROM usable
LEFT JOIN records USING (file_path)
LEFT JOIN regions USING (chrom, region_start, region_end)
WHERE sheet_name = 'rates'
GROUP BY ALL
