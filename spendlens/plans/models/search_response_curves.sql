-- uses: search_rows
SELECT advertiser_id, engine, campaign,
    count(*) AS day_count,
    regr_intercept(ln(clicks), ln(cost)) AS intercept,
    regr_slope(ln(clicks), ln(cost)) AS elasticity,
    corr(ln(clicks), ln(cost)) ** 2 AS r_squared
FROM (
    SELECT advertiser_id, engine, campaign, report_date, sum(clicks) AS clicks, round(sum(cost), 2) AS cost
    FROM search_rows
    WHERE report_date IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
)
WHERE clicks > 0 AND cost > 0
GROUP BY ALL
HAVING count(*) >= 14 AND count(DISTINCT cost) > 1 AND count(DISTINCT clicks) > 1
