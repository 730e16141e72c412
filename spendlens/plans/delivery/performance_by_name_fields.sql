SELECT advertiser_id, dimension, field_value,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    count(DISTINCT left(placement, 6)) AS placements,
    coalesce(sum(clicks) / nullif(sum(impressions), 0), 0) AS click_rate
FROM (
    SELECT *,
        unnest(['channel', 'targeting', 'audience', 'size']) AS dimension,
        if(len(parts) = 10, parts[unnest([4, 6, 8, 9])], NULL) AS field_value
    FROM (SELECT *, string_split(placement, '_') AS parts FROM ad_server_daily)
)
GROUP BY ALL
