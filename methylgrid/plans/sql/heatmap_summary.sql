-- uses: cells, contrasts, markers
WITH kept AS (SELECT count(DISTINCT sample_id) FROM cells WHERE label NOT LIKE '%fetal%')
SELECT false AS filtered, (FROM kept) AS n_samples, count(*) AS n_regions,
       'Heatmap of Multi-tissue Methylation Rate, n=' || count(*) AS title
FROM contrasts WHERE missing <= 0.1
UNION ALL
SELECT true, (FROM kept), count(*),
       'Heatmap of Filtered Multi-tissue Methylation Rate, n=' || count(*) || ', min diff = 0.8'
FROM markers
