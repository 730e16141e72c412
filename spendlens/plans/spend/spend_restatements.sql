-- uses: booked_lines, feed_rows, line_spend_weekly
WITH on_time AS (
    SELECT advertiser_id, code, week_year, week,
        sum(impressions) AS served, sum(video_completions) AS completed, sum(billable_impressions) AS billable
    FROM feed_rows
    WHERE landed_at < least(make_date(week_year, 1, 1) + 7 * week - 1, make_date(week_year, 12, 31)) + 4
    GROUP BY ALL
)
SELECT advertiser_id, supplier, week_year, week,
    sum(CASE cost_method
        WHEN 'CPMV' THEN coalesce(billable, 0) / 1000 * rate
        WHEN 'CPM' THEN coalesce(served, 0) / 1000 * rate
        WHEN 'CPCV' THEN coalesce(completed, 0) * rate
        WHEN 'CPA' THEN weekly_budget
        WHEN 'Flat' THEN if(billable > 0, planned_cost / divisor, 0)
        WHEN 'Free' THEN 0
    END) AS closed_spend,
    sum(spend) AS final_spend
FROM booked_lines
JOIN (SELECT line_id, week_year, week, spend FROM line_spend_weekly) USING (line_id)
LEFT JOIN on_time USING (advertiser_id, code, week_year, week)
GROUP BY ALL
