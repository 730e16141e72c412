-- uses: booked_lines, served_rows
WITH watched AS (
    SELECT line_id, advertiser_id, code, start_date,
        least(end_date, (SELECT max(report_date) FROM ad_server_daily)) AS last_date
    FROM booked_lines
    WHERE start_date <= end_date
), days AS (
    SELECT *, count(live) OVER (PARTITION BY line_id ORDER BY report_date) AS live_so_far
    FROM (SELECT *, unnest(generate_series(start_date, last_date, INTERVAL 1 DAY))::DATE AS report_date FROM watched)
    LEFT JOIN (SELECT DISTINCT advertiser_id, code, report_date, true AS live FROM served_rows WHERE impressions > 0)
        USING (advertiser_id, code, report_date)
    QUALIFY count(live) OVER (PARTITION BY line_id) > 0
)
SELECT line_id, min(report_date) AS gap_start, advertiser_id, max(report_date) AS gap_end,
    count(*)::INTEGER AS gap_days,
    CASE WHEN gap_start = start_date THEN 'late_start' WHEN gap_end = last_date THEN 'early_stop'
        ELSE 'interruption' END AS kind
FROM days
WHERE live IS NULL
GROUP BY line_id, advertiser_id, start_date, last_date, live_so_far
HAVING count(*) >= 3
