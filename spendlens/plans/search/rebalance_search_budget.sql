-- Tries every price at which a campaign meets a limit, then interpolates between the two around the total.
-- uses: search_rows
WITH campaigns AS (
    SELECT advertiser_id, campaign, round(sum(cost), 9) AS cost, sum(clicks)::BIGINT AS clicks
    FROM search_rows
    WHERE campaign IS NOT NULL
    GROUP BY ALL
    HAVING round(sum(cost), 9) > 0 AND sum(clicks) > 0
), trials AS (
    SELECT advertiser_id, price, sum(least(greatest(clicks * price, 0.5 * cost), 1.5 * cost) - cost) AS surplus
    FROM (SELECT DISTINCT advertiser_id, unnest([0.5, 1.5]) * cost / clicks AS price FROM campaigns)
    JOIN campaigns USING (advertiser_id)
    GROUP BY ALL
), brackets AS (
    SELECT advertiser_id,
        max({price: price, surplus: surplus}) FILTER (surplus <= 0) AS low,
        min({price: price, surplus: surplus}) FILTER (surplus > 0) AS high
    FROM trials
    GROUP BY ALL
)
SELECT advertiser_id, campaign, cost, clicks,
    least(greatest(clicks * price, 0.5 * cost), 1.5 * cost) AS new_budget
FROM campaigns
JOIN (
    SELECT advertiser_id, low.price - low.surplus * (high.price - low.price) / (high.surplus - low.surplus) AS price
    FROM brackets
) USING (advertiser_id)
