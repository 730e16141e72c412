-- uses: reconcile_delivery
SELECT advertiser_id, code, week_year, week,
    coalesce(impressions, 0) AS impressions,
    coalesce(clicks, 0) AS clicks,
    coalesce(video_completions, 0) AS video_completions,
    coalesce(billable_impressions, 0) AS billable_impressions
FROM reconcile_delivery
