-- uses: sites, listed_regions
SELECT sample_id, s.chrom, site_start, site_end, meth_rate, meth_count, unmeth_count,
       region_start, region_end, extra
FROM sites s JOIN listed_regions r ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
