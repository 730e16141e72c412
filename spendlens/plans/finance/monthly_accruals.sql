-- uses: spend_combined
SELECT advertiser_id, supplier, date_trunc('month', day)::DATE AS month_start,
    sum(spend / (end_date - start_date + 1)) AS accrued,
    count(DISTINCT start_date) AS week_count,
    count(DISTINCT start_date) FILTER (unpriced_lines > 0) AS incomplete_weeks
FROM (SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM spend_combined)
GROUP BY ALL
