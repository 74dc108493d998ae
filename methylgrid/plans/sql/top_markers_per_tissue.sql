-- uses: cells, autosomes
WITH kept AS (SELECT * FROM cells SEMI JOIN autosomes USING (chrom) WHERE label NOT LIKE '%fetal%'),
candidates AS (
    SELECT tissue, chrom, region_start, region_end,
           avg(meth_rate) FILTER (label = tissue) - avg(meth_rate) FILTER (label <> tissue) AS diff
    FROM kept, (SELECT DISTINCT label AS tissue FROM kept)
    GROUP BY tissue, chrom, region_start, region_end
    HAVING diff IS NOT NULL AND avg((meth_rate IS NULL)::INT) FILTER (label = tissue) <= 0.1
)
SELECT tissue AS label,
       row_number() OVER (
           PARTITION BY tissue ORDER BY round(abs(diff), 9) DESC, chrom, region_start, region_end
       )::INT AS marker_rank,
       chrom, region_start, region_end, diff
FROM candidates
QUALIFY marker_rank <= 25
