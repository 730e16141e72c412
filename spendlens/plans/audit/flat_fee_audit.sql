-- uses: booked_lines, weekly_delivery
SELECT *,
    if(billed_weeks = 0, 0, planned_cost * billed_weeks / divisor) AS billed,
    CASE
        WHEN billed_weeks = 0 THEN 'unbilled'
        WHEN billed IS NULL THEN 'unknown'
        WHEN billed_weeks > divisor THEN 'over'
        WHEN billed_weeks < divisor THEN 'under'
        ELSE 'even'
    END AS verdict
FROM (
    SELECT line_id, advertiser_id, supplier, planned_cost,
        (count(*) FILTER (billable_impressions > 0))::INTEGER AS billed_weeks, divisor
    FROM booked_lines
    LEFT JOIN weekly_delivery USING (advertiser_id, code)
    WHERE cost_method = 'Flat'
    GROUP BY ALL
)
