-- uses: booked_lines, weekly_delivery
SELECT line_id, week_year, week, advertiser_id, supplier, cost_method,
    coalesce(d.impressions, 0) AS impressions,
    coalesce(d.clicks, 0) AS clicks,
    coalesce(d.video_completions, 0) AS video_completions,
    coalesce(d.billable_impressions, 0) AS billable_impressions,
    CASE cost_method
        WHEN 'CPMV' THEN coalesce(d.billable_impressions, 0) / 1000 * rate
        WHEN 'CPM' THEN coalesce(d.impressions, 0) / 1000 * rate
        WHEN 'CPCV' THEN coalesce(d.video_completions, 0) * rate
        WHEN 'CPA' THEN weekly_budget
        WHEN 'Flat' THEN if(d.billable_impressions > 0, planned_cost / divisor, 0)
        WHEN 'Free' THEN 0
    END AS spend,
    CASE
        WHEN spend IS NOT NULL THEN 'priced'
        WHEN cost_method IN ('CPMV', 'CPM', 'CPCV', 'CPA', 'Flat') THEN 'missing_input'
        ELSE 'unknown_method'
    END AS price_status
FROM booked_lines
JOIN (SELECT DISTINCT advertiser_id, week_year, week FROM weekly_delivery) USING (advertiser_id)
LEFT JOIN weekly_delivery AS d USING (advertiser_id, code, week_year, week)
