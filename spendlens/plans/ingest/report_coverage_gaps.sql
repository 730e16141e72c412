-- uses: report_file_catalog, report_total_check
WITH downloads AS (
    SELECT advertiser_id, campaign, range_start, range_end, status
    FROM report_file_catalog
    JOIN report_total_check USING (file_id, advertiser_id)
    WHERE campaign IS NOT NULL AND range_start <= range_end
), uncovered AS (
    SELECT advertiser_id, campaign, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT advertiser_id, campaign, min(range_start) AS first_day, max(range_end) AS last_day
          FROM downloads GROUP BY ALL)
    EXCEPT
    SELECT advertiser_id, campaign, unnest(generate_series(range_start, range_end, INTERVAL 1 DAY))::DATE
    FROM downloads
    WHERE status = 'ok'
), gaps AS (
    SELECT advertiser_id, campaign, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY advertiser_id, campaign ORDER BY day))::INTEGER AS run
          FROM uncovered)
    GROUP BY advertiser_id, campaign, run
)
SELECT gaps.*, count(*) FILTER (range_start <= gap_end AND range_end >= gap_start) AS failed_files
FROM gaps
JOIN downloads USING (advertiser_id, campaign)
GROUP BY ALL
