-- uses: price_flat
SELECT line_id, week_year, week,
    CASE
        WHEN billable_impressions > 0 AND flight_weeks <> 0 THEN 'weekly_part'
        WHEN billable_impressions > 0 AND flight_weeks = 0 THEN 'whole_fee'
        WHEN billable_impressions <= 0 THEN 'not_delivered'
    END AS fee_case,
    spend
FROM price_flat
