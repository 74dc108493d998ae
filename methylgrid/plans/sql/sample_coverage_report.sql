-- uses: sites, regions, sample_rates
SELECT sample_id, n_rows, n_rows - coalesce(n_valid, 0) AS n_invalid,
       coalesce(n_on_target, 0) AS n_on_target, coalesce(n_regions, 0) AS n_regions,
       coalesce(n_valid - n_rates, 0) AS n_missing_rate, mean_depth, max_rate,
       coalesce(max_rate > 1, false) AS above_one
FROM (SELECT sample_id, count(*) AS n_rows FROM site_calls GROUP BY ALL)
LEFT JOIN (
    SELECT sample_id, count(*) AS n_valid, count(meth_rate) AS n_rates,
           avg(meth_count + unmeth_count) AS mean_depth, max(meth_rate) AS max_rate
    FROM sites GROUP BY ALL
) USING (sample_id)
LEFT JOIN (
    SELECT sample_id, count(*) AS n_on_target
    FROM sites s SEMI JOIN regions r ON s.chrom = r.chrom AND s.lo < r.hi AND r.lo < s.hi
    GROUP BY ALL
) USING (sample_id)
LEFT JOIN (SELECT sample_id, count(*) AS n_regions FROM sample_rates GROUP BY ALL) USING (sample_id)
