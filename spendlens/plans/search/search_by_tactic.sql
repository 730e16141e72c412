-- uses: search_rows
SELECT *,
    cost / nullif(clicks, 0) AS cpc,
    make_date(week_year, 1, 1) + 7 * (week - 1) AS start_date,
    least(start_date + 6, make_date(week_year, 12, 31)) AS end_date
FROM (
    SELECT feed.advertiser_id, week_year, week, tactic,
        if(count(impressions) = count(*), sum(impressions), NULL)::BIGINT AS impressions,
        if(count(clicks) = count(*), sum(clicks), NULL)::BIGINT AS clicks,
        if(count(cost) = count(*), sum(cost), NULL) AS cost
    FROM search_rows AS feed
    LEFT JOIN campaign_tactics AS mapping
        ON mapping.advertiser_id = feed.advertiser_id AND mapping.campaign IS NOT DISTINCT FROM feed.campaign
    GROUP BY ALL
)
