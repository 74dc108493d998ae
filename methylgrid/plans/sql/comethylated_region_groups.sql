-- uses: cleaned
WITH RECURSIVE links AS (
    SELECT a.region_id AS here, b.region_id AS there
    FROM cleaned a
    JOIN cleaned b ON a.sample_id = b.sample_id AND a.chrom = b.chrom
                  AND b.region_start BETWEEN a.region_start - 5000 AND a.region_start + 5000
    WHERE a.meth_rate IS NOT NULL AND b.meth_rate IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 10 AND corr(a.meth_rate, b.meth_rate) > 0.9
       AND min(a.meth_rate) < max(a.meth_rate) AND min(b.meth_rate) < max(b.meth_rate)
), kept AS (
    SELECT DISTINCT chrom, region_start, region_end, region_id FROM cleaned
), reachable(origin, member) AS (
    SELECT region_id, region_id FROM kept
    UNION
    SELECT origin, there FROM reachable JOIN links ON member = here
)
SELECT o.chrom, o.region_start, o.region_end,
       first(m.region_id ORDER BY m.region_start, m.region_end) AS group_id, count(*) AS group_size
FROM reachable JOIN kept o ON origin = o.region_id JOIN kept m ON member = m.region_id
GROUP BY o.chrom, o.region_start, o.region_end
