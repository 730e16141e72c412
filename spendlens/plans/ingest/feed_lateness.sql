-- uses: feed_rows, search_rows
SELECT advertiser_id, feed,
    count(*) AS row_count,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag,
    count(*) FILTER (lag > 7) AS late_rows
FROM (
    SELECT advertiser_id, feed, (landed_at::DATE - report_date)::INTEGER AS lag FROM feed_rows
    UNION ALL
    SELECT advertiser_id, 'search_' || engine, (landed_at::DATE - report_date)::INTEGER FROM search_rows
)
WHERE lag IS NOT NULL
GROUP BY ALL
