-- uses: served_rows
WITH steps AS (
    SELECT *, report_date - lag(report_date) OVER (PARTITION BY advertiser_id, code ORDER BY report_date) AS step
    FROM served_rows
    WHERE code IS NOT NULL AND report_date IS NOT NULL AND impressions > 0
)
SELECT advertiser_id, code, min(report_date) AS run_start, max(report_date) AS run_end,
    count(DISTINCT report_date)::INTEGER AS active_days, sum(impressions)::BIGINT AS impressions
FROM (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY advertiser_id, code ORDER BY report_date) AS run_no
    FROM steps
)
GROUP BY advertiser_id, code, run_no
