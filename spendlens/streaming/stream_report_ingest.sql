-- uses: read_ad_server_reports, report_total_check
FROM (
    SELECT advertiser_id, report_date, placement, sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks, sum(video_completions)::BIGINT AS video_completions, file_id, landed_at
    FROM read_ad_server_reports
    JOIN (SELECT file_id, landed_at FROM report_files) USING (file_id)
    SEMI JOIN (FROM report_total_check WHERE status = 'ok') USING (file_id)
    WHERE report_date IS NOT NULL AND placement IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (
    PARTITION BY advertiser_id, report_date, placement ORDER BY landed_at DESC, file_id DESC
) = 1
