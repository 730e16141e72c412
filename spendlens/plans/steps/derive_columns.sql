-- uses: verified_rows
SELECT * FROM verified_rows
