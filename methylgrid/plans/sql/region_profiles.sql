-- uses: cleaned
SELECT chrom, region_start, region_end,
       row_number() OVER (ORDER BY chrom, region_start, region_end) - 1 AS leaf_id,
       list(coalesce(meth_rate, 0) ORDER BY label, sample_id) AS profile,
       count(*) - count(meth_rate) AS n_filled
FROM cleaned
GROUP BY chrom, region_start, region_end
