-- uses: sites, regions
SELECT s.*, r.region_start, r.region_end
FROM sites s JOIN regions r ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
