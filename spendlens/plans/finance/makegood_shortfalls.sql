-- uses: booked_lines, feed_rows
WITH memberships AS (
    SELECT DISTINCT advertiser_id, code, left(package, 6) AS package_code FROM feed_rows WHERE package_code <> code
), credited AS (
    SELECT * FROM feed_rows
    UNION ALL
    SELECT feed_rows.* REPLACE (package_code AS code) FROM feed_rows JOIN memberships USING (advertiser_id, code)
), lines AS (
    SELECT line_id, line.advertiser_id, supplier, cost_method, planned_cost, end_date,
        planned_cost * if(cost_method = 'CPCV', 1, 1000) / rate AS booked_units,
        coalesce(sum(CASE cost_method
            WHEN 'CPMV' THEN billable_impressions
            WHEN 'CPM' THEN impressions
            WHEN 'CPCV' THEN video_completions
        END), 0)::BIGINT AS delivered_units
    FROM booked_lines AS line
    LEFT JOIN credited ON credited.advertiser_id = line.advertiser_id AND credited.code = line.code
        AND report_date BETWEEN start_date AND end_date
    WHERE cost_method IN ('CPMV', 'CPM', 'CPCV') AND rate > 0 AND planned_cost > 0 AND start_date <= end_date
        AND end_date <= (SELECT max(report_date) FROM ad_server_daily)
    GROUP BY ALL
)
SELECT *, delivered_units / booked_units AS delivered_share, planned_cost * (1 - delivered_share) AS shortfall_value
FROM lines
WHERE delivered_share < 1
