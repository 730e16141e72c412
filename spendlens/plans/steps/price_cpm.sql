-- uses: booked_lines, line_spend_weekly
SELECT line_id, week_year, week, impressions, rate, spend
FROM line_spend_weekly
JOIN booked_lines USING (line_id, cost_method)
WHERE cost_method = 'CPM'
