-- uses: spend_display, spend_package
SELECT *,
    package_spend / nullif(display_spend, 0) AS ratio,
    (
        SELECT count(*) FROM plan_lines AS line
        WHERE line.advertiser_id = totals.advertiser_id AND line.supplier IS NOT DISTINCT FROM totals.supplier
            AND sheet IN ('2h', 'q4') AND cost_method = 'Flat'
    ) AS flat_lines
FROM (
    SELECT advertiser_id, supplier,
        round(sum(spend) FILTER (is_display), 9) AS display_spend,
        sum(spend) FILTER (NOT is_display) AS package_spend,
        count(*) FILTER (is_display AND spend IS NULL) AS display_null_weeks,
        count(*) FILTER (NOT is_display AND spend IS NULL) AS package_null_weeks
    FROM (
        SELECT advertiser_id, supplier, spend, true AS is_display FROM spend_display
        UNION ALL
        SELECT advertiser_id, supplier, spend, false FROM spend_package
    )
    GROUP BY ALL
) AS totals
