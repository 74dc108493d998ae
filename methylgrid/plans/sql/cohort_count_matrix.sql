-- uses: usable, regions, sample_rates
SELECT sample_id, chrom, region_start, region_end, sample_ord, pooled_rate AS meth_rate
FROM (SELECT * FROM usable, regions WHERE sheet_name = 'cohort')
LEFT JOIN sample_rates USING (sample_id, chrom, region_start, region_end)
