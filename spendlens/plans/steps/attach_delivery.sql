-- uses: booked_lines, reconcile_delivery
SELECT line_id, line.advertiser_id, line.code, week_year, week,
    impressions, clicks, video_completions, billable_impressions
FROM booked_lines AS line
LEFT JOIN reconcile_delivery AS d ON d.advertiser_id = line.advertiser_id AND d.code IS NOT DISTINCT FROM line.code
