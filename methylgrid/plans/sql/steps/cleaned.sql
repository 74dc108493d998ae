-- uses: cells, autosomes
SELECT *
FROM cells SEMI JOIN autosomes USING (chrom)
QUALIFY label NOT LIKE '%fetal%'
    AND avg((meth_rate IS NULL)::INT) FILTER (label = 'placenta')
        OVER (PARTITION BY region_id) <= 0.1
