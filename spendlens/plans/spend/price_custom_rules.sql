-- uses: booked_lines, weekly_delivery
SELECT line_id, week_year, week, advertiser_id,
    if(cost_method IN ('CPMV', 'Flat', 'CPC'), cost_method, 'default') AS rule,
    CASE cost_method
        WHEN 'CPMV' THEN billable_impressions / 1000 * rate
        WHEN 'Flat' THEN 5
        WHEN 'CPC' THEN clicks * rate
        ELSE 0
    END AS spend
FROM booked_lines
JOIN weekly_delivery USING (advertiser_id, code)
