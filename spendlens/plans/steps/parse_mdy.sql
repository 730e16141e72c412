-- uses: verified_rows
SELECT date_text, count(*) AS row_count, report_date FROM verified_rows GROUP BY ALL
