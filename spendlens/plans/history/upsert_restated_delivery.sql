SELECT advertiser_id, report_date, site, placement, package, impressions, clicks, video_completions, landed_at,
    min(landed_at) OVER versions AS first_landed_at
FROM ad_server_daily
WHERE report_date IS NOT NULL AND placement IS NOT NULL
WINDOW versions AS (PARTITION BY advertiser_id, report_date, site, placement)
QUALIFY row_number() OVER (
    versions ORDER BY landed_at DESC, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
        video_completions DESC NULLS LAST, package DESC NULLS LAST
) = 1
