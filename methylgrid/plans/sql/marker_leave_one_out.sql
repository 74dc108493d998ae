-- uses: cleaned, markers
WITH present AS (
    SELECT * FROM cleaned SEMI JOIN markers USING (region_id) WHERE meth_rate IS NOT NULL
),
trials AS (
    SELECT rest.chrom, rest.region_start, rest.region_end,
           abs(avg(rest.meth_rate) FILTER (rest.label = 'placenta')
               - avg(rest.meth_rate) FILTER (rest.label <> 'placenta')) AS abs_diff
    FROM present omitted
    JOIN present rest ON rest.region_id = omitted.region_id AND rest.sample_id <> omitted.sample_id
    GROUP BY rest.chrom, rest.region_start, rest.region_end, omitted.sample_id
)
SELECT chrom, region_start, region_end, count(*) AS n_trials,
       count(*) FILTER (abs_diff > 0.8 + 1e-9) AS n_held, min(abs_diff) AS min_abs_diff
FROM trials
GROUP BY chrom, region_start, region_end
