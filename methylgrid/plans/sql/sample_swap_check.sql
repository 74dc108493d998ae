-- uses: sample_rates
WITH nearest AS (
    SELECT a.sample_id, a.label, b.sample_id AS nearest_sample, b.label AS nearest_label,
           sqrt(avg((a.meth_rate - b.meth_rate) ** 2)) AS distance
    FROM sample_rates a JOIN sample_rates b USING (chrom, region_start, region_end)
    WHERE a.sample_id <> b.sample_id AND a.meth_rate IS NOT NULL AND b.meth_rate IS NOT NULL
    GROUP BY a.sample_id, a.label, b.sample_id, b.label
    QUALIFY row_number() OVER (
        PARTITION BY a.sample_id ORDER BY round(distance, 12), b.sample_id) = 1
)
SELECT *, label <> nearest_label AND count(*) OVER (PARTITION BY label) > 1 AS suspect
FROM nearest
