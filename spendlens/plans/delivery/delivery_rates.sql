-- uses: feed_rows
SELECT *,
    if(impressions = 0, 0, clicks / impressions) AS click_rate,
    if(impressions = 0, 0, video_completions / impressions) AS completion_rate,
    if(impressions = 0, 0, billable_impressions / impressions) AS billable_share
FROM (
    SELECT advertiser_id, code,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(video_completions), 0)::BIGINT AS video_completions,
        coalesce(sum(billable_impressions), 0)::BIGINT AS billable_impressions
    FROM feed_rows
    WHERE code IS NOT NULL
    GROUP BY ALL
)
