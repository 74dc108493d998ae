-- uses: sites, regions, text_regions
SELECT sample_id, r.chrom, r.region_start, r.region_end, avg(meth_rate) AS meth_rate, is_new
FROM (
    SELECT text_regions.*, n_listed IS NULL AS is_new
    FROM text_regions LEFT JOIN regions USING (chrom, region_start, region_end)
) r
JOIN sites s ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
GROUP BY ALL
