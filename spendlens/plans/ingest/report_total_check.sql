-- uses: report_body_lines
SELECT file_id, advertiser_id,
    CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN total_impressions IS NULL OR total_clicks IS NULL THEN 'no_total'
        WHEN damaged_rows > 0 THEN 'damaged'
        WHEN impressions <> total_impressions OR clicks <> total_clicks THEN 'mismatch'
        ELSE 'ok'
    END AS status,
    good_rows, damaged_rows, impressions, clicks, total_impressions, total_clicks
FROM (
    SELECT file_id, advertiser_id,
        count(role) > 0 AS has_header,
        count(*) FILTER (role = 'good') AS good_rows,
        count(*) FILTER (role = 'damaged') AS damaged_rows,
        coalesce(sum(impressions) FILTER (role = 'good'), 0)::BIGINT AS impressions,
        coalesce(sum(clicks) FILTER (role = 'good'), 0)::BIGINT AS clicks,
        min(impressions) FILTER (role = 'total') AS total_impressions,
        min(clicks) FILTER (role = 'total') AS total_clicks
    FROM report_files
    LEFT JOIN report_body_lines USING (file_id, advertiser_id)
    GROUP BY ALL
)
