-- uses: regions, matches
SELECT chrom, region_start, region_end, n_listed,
       count(sample_id) AS n_sites,
       count(DISTINCT site_start) AS n_positions,
       count(DISTINCT sample_id) AS n_samples,
       coalesce(sum(meth + unmeth), 0)::BIGINT AS n_reads
FROM regions LEFT JOIN matches USING (chrom, region_start, region_end)
GROUP BY ALL
