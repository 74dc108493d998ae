-- uses: regions, autosomes
SELECT sample_id, chrom, count(*) AS n_sites,
       (SELECT count(*) FROM regions WHERE regions.chrom = site_calls.chrom) AS n_regions,
       chrom IN (FROM autosomes) AS is_autosome
FROM site_calls
WHERE chrom IS NOT NULL
GROUP BY sample_id, chrom
