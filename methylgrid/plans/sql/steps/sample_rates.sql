-- uses: matches
SELECT sample_id, label, chrom, region_start, region_end,
       count(*) AS n_sites,
       avg(meth_rate) AS meth_rate,
       sum(meth)::BIGINT AS meth_total,
       sum(unmeth)::BIGINT AS unmeth_total,
       if(sum(meth + unmeth) > 0, sum(meth) / sum(meth + unmeth), 0) AS pooled_rate
FROM matches
GROUP BY ALL
