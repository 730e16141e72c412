-- uses: feed_rows
WITH daily AS (
    SELECT feed, advertiser_id, code, report_date, min(landed_at) AS first_at,
        sum(coalesce(impressions, billable_impressions, 0))::BIGINT AS units
    FROM feed_rows
    WHERE code IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
)
SELECT advertiser_id, code, report_date, s.units AS impressions, v.units AS billable_impressions,
    CASE WHEN v.feed IS NULL THEN 'awaiting_verification' WHEN s.feed IS NULL THEN 'awaiting_ad_server'
        ELSE 'matched' END AS status,
    if(status = 'matched', greatest(s.first_at, v.first_at), NULL) AS matched_at
FROM (FROM daily WHERE feed = 'ad_server') AS s
FULL JOIN (FROM daily WHERE feed = 'verification') AS v USING (advertiser_id, code, report_date)
