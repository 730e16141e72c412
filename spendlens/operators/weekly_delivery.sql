-- Dated, named delivery per advertiser, code and week, with missing counts as 0.
-- uses: feed_rows
SELECT advertiser_id, code, week_year, week,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(video_completions), 0)::BIGINT AS video_completions,
    coalesce(sum(billable_impressions), 0)::BIGINT AS billable_impressions
FROM feed_rows
WHERE code IS NOT NULL AND report_date IS NOT NULL
GROUP BY ALL
