-- uses: sites
SELECT sample_id, chrom, site_start, site_end, count(*) AS n_rows,
       count(DISTINCT (meth_rate, meth_count, unmeth_count)) AS n_versions,
       min(meth_rate) AS min_rate, max(meth_rate) AS max_rate
FROM sites
GROUP BY ALL
HAVING count(*) > 1
