-- The rows of predict_placement_click_rate without the prediction.
-- uses: served_rows
SELECT advertiser_id, code, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM served_rows
WHERE report_date IS NOT NULL AND code IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions
GROUP BY ALL
HAVING min(report_date) > DATE '2017-10-31'
