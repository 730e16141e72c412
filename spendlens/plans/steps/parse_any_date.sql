-- uses: parse_mdy, year_first_dates
SELECT date_text, row_count, coalesce(report_date, day) AS report_date
FROM parse_mdy
LEFT JOIN year_first_dates ON text = date_text
