-- The rows of forecast_supplier_spend without the forecast.
-- uses: spend_combined
SELECT wanted.advertiser_id, wanted.supplier, 2017 AS week_year, wanted.week,
    coalesce(max(spend) FILTER (report.week = wanted.week), 0) AS actual_spend,
    coalesce(max(spend) FILTER (report.week = 48), 0) AS naive_spend
FROM (SELECT DISTINCT advertiser_id, supplier, unnest([49, 50, 51, 52]) AS week FROM plan_lines) AS wanted
LEFT JOIN spend_combined AS report ON report.advertiser_id = wanted.advertiser_id
    AND report.supplier IS NOT DISTINCT FROM wanted.supplier AND report.week_year = 2017
GROUP BY wanted.advertiser_id, wanted.supplier, wanted.week
