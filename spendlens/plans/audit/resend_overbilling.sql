-- uses: booked_lines, feed_rows, line_spend_weekly
WITH newest_rows AS (
    SELECT * FROM feed_rows
    QUALIFY row_number() OVER (
        PARTITION BY feed, advertiser_id, placement, site, media_property, report_date
        ORDER BY landed_at DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
            video_completions DESC NULLS LAST, billable_impressions DESC NULLS LAST
    ) = 1
), newest AS (
    SELECT advertiser_id, code, week_year, week,
        sum(impressions) AS served, sum(video_completions) AS completed, sum(billable_impressions) AS billable
    FROM newest_rows
    GROUP BY ALL
)
SELECT advertiser_id, supplier, week_year, week,
    sum(spend) AS reported_spend,
    sum(CASE cost_method
        WHEN 'CPMV' THEN coalesce(billable, 0) / 1000 * rate
        WHEN 'CPM' THEN coalesce(served, 0) / 1000 * rate
        WHEN 'CPCV' THEN coalesce(completed, 0) * rate
        WHEN 'CPA' THEN weekly_budget
        WHEN 'Flat' THEN if(billable > 0, planned_cost / divisor, 0)
        WHEN 'Free' THEN 0
    END) AS corrected_spend,
    round(reported_spend - corrected_spend, 9) AS overbilled
FROM booked_lines
JOIN (SELECT line_id, week_year, week, spend FROM line_spend_weekly) USING (line_id)
LEFT JOIN newest USING (advertiser_id, code, week_year, week)
GROUP BY advertiser_id, supplier, week_year, week
HAVING abs(overbilled) >= 0.005
