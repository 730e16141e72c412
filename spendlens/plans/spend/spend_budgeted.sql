-- uses: strict_ledger
SELECT advertiser_id, supplier, week_year, week,
    if(count(price) FILTER (cost_method NOT IN ('CPM', 'CPCV')) = count(*), sum(price), NULL) AS spend,
    week_start AS start_date,
    week_end AS end_date
FROM strict_ledger
WHERE sheet_no = 1
GROUP BY ALL
