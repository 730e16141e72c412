-- uses: spend_combined
SELECT advertiser_id,
    row_number() OVER (PARTITION BY advertiser_id ORDER BY week_year, week, supplier NULLS LAST) AS row_no,
    supplier, week_year, week, spend, start_date, end_date
FROM spend_combined
