-- uses: cells, autosomes
WITH means AS (
    SELECT label, region_id, avg(meth_rate) AS rate
    FROM cells SEMI JOIN autosomes USING (chrom)
    WHERE label NOT LIKE '%fetal%'
    GROUP BY ALL
)
SELECT a.label AS label_a, b.label AS label_b,
       count(a.rate - b.rate) AS n_regions,
       count(*) FILTER (a.rate - b.rate > 0.8 + 1e-9) AS n_a_higher,
       count(*) FILTER (b.rate - a.rate > 0.8 + 1e-9) AS n_b_higher,
       avg(abs(a.rate - b.rate)) AS mean_abs_diff
FROM means a JOIN means b ON a.region_id = b.region_id AND a.label < b.label
GROUP BY a.label, b.label
