-- uses: booked_lines, weekly_delivery
SELECT line_id, advertiser_id, code, week_year, week, impressions IS NOT NULL AS delivered
FROM booked_lines
JOIN (SELECT DISTINCT advertiser_id, week_year, week FROM weekly_delivery) USING (advertiser_id)
LEFT JOIN weekly_delivery USING (advertiser_id, code, week_year, week)
