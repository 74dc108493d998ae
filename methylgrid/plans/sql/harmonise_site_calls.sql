-- uses: sites
WITH repaired AS (
    SELECT sample_id, 'chr' || regexp_replace(trim(chrom, ' '), '^[Cc][Hh][Rr]', '') AS chrom,
           site_start, site_end,
           coalesce(max(meth_rate) OVER (PARTITION BY sample_id) > 1, false) AS rescaled,
           meth_rate / CASE WHEN rescaled THEN 100 ELSE 1 END AS rate,
           CASE WHEN meth_count >= 0 THEN meth_count END AS methylated,
           CASE WHEN unmeth_count >= 0 THEN unmeth_count END AS unmethylated
    FROM sites
)
SELECT sample_id, chrom, site_start, site_end, avg(rate) AS meth_rate,
       sum(methylated)::BIGINT AS meth_count, sum(unmethylated)::BIGINT AS unmeth_count,
       sum(copies)::BIGINT AS n_rows, rescaled
FROM (SELECT *, count(*) AS copies FROM repaired GROUP BY ALL)
GROUP BY ALL
