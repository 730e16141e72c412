-- uses: served_rows
SELECT report_date, count(*) AS row_count, week_year, week FROM served_rows GROUP BY ALL
