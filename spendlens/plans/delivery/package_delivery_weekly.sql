-- uses: served_rows, verified_rows
WITH served AS (
    SELECT *, left(package, 6) AS package_code FROM served_rows WHERE code IS NOT NULL AND report_date IS NOT NULL
), verified AS (
    SELECT v.*, package_code
    FROM (FROM verified_rows WHERE code IS NOT NULL AND report_date IS NOT NULL) AS v
    ASOF LEFT JOIN (
        SELECT advertiser_id, code, report_date, min(package_code) AS package_code
        FROM served WHERE package IS NOT NULL GROUP BY ALL
    ) AS s ON s.advertiser_id = v.advertiser_id AND s.code = v.code AND s.report_date <= v.report_date
)
SELECT advertiser_id, package_code, week_year, week,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(billable_impressions), 0)::BIGINT AS billable_impressions,
    count(DISTINCT code) AS placements
FROM (FROM served UNION ALL BY NAME FROM verified)
GROUP BY ALL
