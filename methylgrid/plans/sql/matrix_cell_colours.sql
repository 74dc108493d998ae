-- uses: cells
SELECT sample_id, region_id, meth_rate IS NULL AS is_missing,
       CASE WHEN meth_rate IS NULL THEN '#808080'
            ELSE printf('#%02X%02X%02X', i, round(215 * i / 255)::INT, 255 - i) END AS colour
FROM (SELECT *, least(greatest(floor(256 * meth_rate), 0), 255)::INT AS i FROM cells)
