-- uses: search_rows
SELECT advertiser_id, campaign,
    CASE
        WHEN map_rows = 0 THEN 'unmapped'
        WHEN feed_rows = 0 THEN 'unused'
        WHEN tactics > 1 THEN 'conflict'
        WHEN map_rows > 1 THEN 'repeated'
        WHEN tactics = 0 THEN 'no_tactic'
        ELSE 'ok'
    END AS status,
    map_rows, tactics, cost, cost * greatest(map_rows, 1) AS reported_cost
FROM (
    SELECT advertiser_id, campaign,
        count(*) - count(engine) AS map_rows,
        count(engine) AS feed_rows,
        count(DISTINCT tactic) AS tactics,
        coalesce(sum(cost), 0) AS cost
    FROM (FROM search_rows UNION ALL BY NAME FROM campaign_tactics)
    GROUP BY ALL
)
