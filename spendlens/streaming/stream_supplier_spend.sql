-- uses: booked_lines, feed_rows
SELECT advertiser_id, supplier, cost_method, week_year, week,
    sum(charged)::BIGINT AS units,
    sum(charged / if(cost_method = 'CPCV', 1, 1000) * rate) AS spend
FROM (
    SELECT *, coalesce(if(cost_method = 'CPCV', video_completions, impressions), billable_impressions, 0) AS charged
    FROM feed_rows
    JOIN booked_lines USING (advertiser_id, code)
    WHERE rate IS NOT NULL AND report_date IS NOT NULL
        AND if(feed = 'verification', cost_method = 'CPMV', cost_method IN ('CPM', 'CPCV'))
)
GROUP BY ALL
