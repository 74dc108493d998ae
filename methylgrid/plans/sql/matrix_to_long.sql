-- uses: cells
SELECT * FROM cells
