SELECT month_start, site, (sum(impressions) OVER (PARTITION BY month_start))::BIGINT AS month_impressions, impressions
FROM (
    SELECT date_trunc('month', report_date)::DATE AS month_start, site, sum(impressions)::BIGINT AS impressions
    FROM ad_server_daily
    WHERE report_date IS NOT NULL AND site IS NOT NULL AND impressions > 0
    GROUP BY ALL
)
QUALIFY impressions * 100 >= month_impressions
