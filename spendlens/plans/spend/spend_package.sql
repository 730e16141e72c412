-- uses: verified_rows, year_first_dates
WITH delivery AS (
    SELECT advertiser_id, code, isoyear(day)::INTEGER AS week_year, weekofyear(day)::INTEGER AS week,
        coalesce(sum(billable), 0) AS billable
    FROM (
        SELECT advertiser_id, left(package, 6) AS code, report_date AS day, 0 AS billable FROM ad_server_daily
        UNION ALL
        SELECT advertiser_id, code, coalesce(report_date, day), billable_impressions
        FROM verified_rows LEFT JOIN year_first_dates ON text = date_text
    )
    WHERE code IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id, supplier, week_year, week,
    sum(CASE cost_method WHEN 'CPMV' THEN billable / 1000 * coalesce(rate, 0) WHEN 'Free' THEN 0 END) AS spend,
    min(week) FILTER (billable IS NOT NULL) AS matched_week,
    count(*) - count(*) FILTER (cost_method IN ('CPMV', 'Free')) AS unknown_lines
FROM (SELECT *, placement_number AS code FROM plan_lines WHERE sheet IN ('2h', 'q4'))
JOIN (SELECT DISTINCT advertiser_id, week_year, week FROM delivery) USING (advertiser_id)
LEFT JOIN delivery USING (advertiser_id, code, week_year, week)
GROUP BY ALL
