-- uses: text_sites, regions
SELECT file_path, r.chrom, region_start, region_end,
       count(*) AS n_sites, avg(meth_rate) AS meth_rate
FROM text_sites s JOIN regions r ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
GROUP BY ALL
