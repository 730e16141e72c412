-- uses: search_rows
WITH per_engine AS (
    SELECT advertiser_id, campaign, week_year, week, engine,
        if(count(impressions) = count(*), sum(impressions), NULL)::BIGINT AS impressions,
        if(count(clicks) = count(*), sum(clicks), NULL)::BIGINT AS clicks,
        if(count(cost) = count(*), sum(cost), NULL) AS cost
    FROM search_rows
    GROUP BY ALL
)
SELECT advertiser_id, campaign, week_year, week,
    if(count(*) = 2, 'both', min(engine)) AS engines,
    min(impressions) FILTER (engine = 'a') AS a_impressions,
    min(clicks) FILTER (engine = 'a') AS a_clicks,
    min(cost) FILTER (engine = 'a') AS a_cost,
    min(cost / nullif(clicks, 0)) FILTER (engine = 'a') AS a_cpc,
    min(impressions) FILTER (engine = 'b') AS b_impressions,
    min(clicks) FILTER (engine = 'b') AS b_clicks,
    min(cost) FILTER (engine = 'b') AS b_cost,
    min(cost / nullif(clicks, 0)) FILTER (engine = 'b') AS b_cpc
FROM per_engine
GROUP BY ALL
