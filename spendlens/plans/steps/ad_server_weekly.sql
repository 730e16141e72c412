-- uses: served_rows
SELECT advertiser_id, code, week_year, week,
    if(count(impressions) = count(*), sum(impressions), NULL)::BIGINT AS impressions,
    if(count(clicks) = count(*), sum(clicks), NULL)::BIGINT AS clicks,
    if(count(video_completions) = count(*), sum(video_completions), NULL)::BIGINT AS video_completions
FROM served_rows
GROUP BY ALL
