-- uses: sample_rates
SELECT sample_id, chrom, region_start, region_end, n_sites, meth_rate FROM sample_rates
