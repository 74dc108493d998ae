-- uses: sample_rates
SELECT sample_id, chrom, region_start, region_end,
       meth_total, unmeth_total, pooled_rate AS meth_rate
FROM sample_rates
