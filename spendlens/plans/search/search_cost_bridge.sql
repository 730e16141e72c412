-- uses: single_tactic_rows
WITH weeks AS (
    SELECT {advertiser_id: advertiser_id, tactic: tactic, campaign: campaign, engine: engine} AS campaign,
        week_year * 53 + week - 1 AS week_index,
        coalesce(sum(clicks), 0) AS clicks,
        coalesce(sum(cost), 0) AS cost
    FROM single_tactic_rows
    GROUP BY ALL
), tactics AS (
    SELECT campaign['advertiser_id'] AS advertiser_id, campaign['tactic'] AS tactic,
        week_index // 53 AS week_year, week_index % 53 + 1 AS week,
        coalesce(sum(earlier.clicks), 0)::BIGINT AS previous_clicks, coalesce(sum(own.clicks), 0)::BIGINT AS clicks,
        coalesce(sum(earlier.cost), 0) AS previous_cost, coalesce(sum(own.cost), 0) AS cost,
        sum(if(own.clicks > 0 AND earlier.clicks > 0, own.cost - own.clicks * earlier.cost / earlier.clicks, 0))
            AS price_effect
    FROM weeks AS own
    FULL JOIN (SELECT * REPLACE (week_index + 1 AS week_index) FROM weeks) AS earlier USING (campaign, week_index)
    GROUP BY ALL
), spans AS (
    SELECT campaign['advertiser_id'] AS advertiser_id, min(week_index) AS first_week, max(week_index) AS last_week
    FROM weeks
    GROUP BY ALL
)
SELECT tactics.*,
    if(previous_clicks > 0, (clicks - previous_clicks) * previous_cost / previous_clicks, 0) AS volume_effect,
    cost - previous_cost - price_effect - volume_effect AS mix_effect
FROM tactics
JOIN spans USING (advertiser_id)
WHERE week_year * 53 + week - 1 BETWEEN first_week + 1 AND last_week
