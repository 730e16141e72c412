-- uses: served_rows, verified_rows
WITH served AS (
    SELECT advertiser_id, code, week_year, week, count(*) AS row_count, sum(impressions)::BIGINT AS impressions,
        sum(clicks)::BIGINT AS clicks, sum(video_completions)::BIGINT AS video_completions
    FROM served_rows GROUP BY ALL
), verified AS (
    SELECT advertiser_id, code, week_year, week, count(*) AS row_count,
        sum(billable_impressions)::BIGINT AS billable_impressions
    FROM verified_rows GROUP BY ALL
)
SELECT coalesce(s.advertiser_id, v.advertiser_id) AS advertiser_id,
    coalesce(s.code, v.code) AS code,
    coalesce(s.week_year, v.week_year) AS week_year,
    coalesce(s.week, v.week) AS week,
    impressions, clicks, video_completions, billable_impressions,
    coalesce(s.row_count, 0) AS ad_server_rows,
    coalesce(v.row_count, 0) AS verification_rows,
    CASE WHEN v.row_count IS NULL THEN 'ad_server' WHEN s.row_count IS NULL THEN 'verification' ELSE 'both' END
        AS seen_in
FROM served AS s
FULL JOIN verified AS v ON s.advertiser_id = v.advertiser_id AND s.code IS NOT DISTINCT FROM v.code
    AND s.week_year IS NOT DISTINCT FROM v.week_year AND s.week IS NOT DISTINCT FROM v.week
