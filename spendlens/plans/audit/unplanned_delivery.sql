-- uses: booked_lines, feed_rows
SELECT advertiser_id, code,
    min(placement) AS placement,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(billable_impressions), 0)::BIGINT AS billable_impressions,
    min(report_date) AS first_date,
    max(report_date) AS last_date
FROM feed_rows
ANTI JOIN booked_lines USING (advertiser_id, code)
GROUP BY ALL
