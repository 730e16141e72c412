-- uses: search_rows
SELECT *, cost / nullif(clicks, 0) AS cpc
FROM (
    SELECT advertiser_id, week_year, week, account,
        if(count(impressions) = count(*), sum(impressions), NULL)::BIGINT AS impressions,
        if(count(clicks) = count(*), sum(clicks), NULL)::BIGINT AS clicks,
        if(count(cost) = count(*), sum(cost), NULL) AS cost
    FROM search_rows
    JOIN advertisers USING (advertiser_id)
    WHERE account = local_account
    GROUP BY ALL
)
