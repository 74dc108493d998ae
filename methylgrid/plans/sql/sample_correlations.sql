-- uses: sites
WITH positions AS (
    SELECT sample_id, chrom, site_start, avg(meth_rate) AS rate
    FROM sites WHERE meth_rate IS NOT NULL GROUP BY ALL
)
SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, count(*) AS n_shared,
       CASE WHEN max(a.rate) - min(a.rate) > 1e-13 AND max(b.rate) - min(b.rate) > 1e-13
            THEN corr(a.rate, b.rate) END AS correlation
FROM positions a
JOIN positions b ON a.chrom = b.chrom AND a.site_start = b.site_start AND a.sample_id < b.sample_id
GROUP BY ALL
