-- uses: booked_lines, feed_rows
SELECT advertiser_id, code, week_year, week,
    CASE
        WHEN billable_impressions IS NULL AND impressions > 0 THEN 'unverified'
        WHEN impressions IS NULL AND billable_impressions > 0 THEN 'unserved'
        WHEN billable_impressions > impressions THEN 'over_served'
        WHEN 2 * billable_impressions < impressions THEN 'low_share'
    END AS finding,
    impressions, billable_impressions
FROM (
    SELECT advertiser_id, code, week_year, week,
        (sum(coalesce(impressions, 0)) FILTER (feed = 'ad_server'))::BIGINT AS impressions,
        (sum(coalesce(billable_impressions, 0)) FILTER (feed = 'verification'))::BIGINT AS billable_impressions
    FROM feed_rows
    SEMI JOIN (FROM booked_lines WHERE cost_method IN ('CPMV', 'Flat')) USING (advertiser_id, code)
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
WHERE finding IS NOT NULL
