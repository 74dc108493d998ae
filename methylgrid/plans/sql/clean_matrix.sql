-- uses: cleaned
SELECT * EXCLUDE (region_id) FROM cleaned
