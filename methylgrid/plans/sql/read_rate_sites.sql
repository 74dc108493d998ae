-- uses: text_sites
SELECT * EXCLUDE (lo, hi) FROM text_sites
