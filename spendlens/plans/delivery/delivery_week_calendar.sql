-- uses: feed_rows
WITH weeks AS (
    SELECT DISTINCT advertiser_id, year(day)::INTEGER AS week_year, ((dayofyear(day) + 6) // 7)::INTEGER AS week
    FROM (
        SELECT advertiser_id, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS day
        FROM feed_rows GROUP BY advertiser_id
    )
)
SELECT advertiser_id, week_year, week,
    make_date(week_year, 1, 1) + 7 * (week - 1) AS start_date,
    least(make_date(week_year, 1, 1) + 7 * week - 1, make_date(week_year, 12, 31)) AS end_date,
    (count(DISTINCT report_date) FILTER (feed = 'ad_server'))::INTEGER AS ad_server_days,
    (count(DISTINCT report_date) FILTER (feed = 'verification'))::INTEGER AS verification_days,
    count(report_date) > 0 AS observed
FROM weeks
LEFT JOIN feed_rows USING (advertiser_id, week_year, week)
GROUP BY advertiser_id, week_year, week
