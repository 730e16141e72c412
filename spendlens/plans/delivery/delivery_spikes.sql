-- uses: served_rows
WITH daily AS (
    SELECT advertiser_id, code, report_date, coalesce(sum(impressions), 0)::BIGINT AS impressions
    FROM served_rows GROUP BY ALL
)
SELECT *, impressions / baseline AS spike_factor
FROM (
    SELECT today.*, count(*)::INTEGER AS history_days, median(earlier.impressions) AS baseline
    FROM daily AS today
    JOIN daily AS earlier USING (advertiser_id, code)
    WHERE today.report_date - earlier.report_date BETWEEN 1 AND 14
    GROUP BY ALL
)
WHERE history_days >= 7 AND baseline > 0 AND impressions > 5 * baseline
