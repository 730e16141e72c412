-- uses: booked_lines, spend_combined
WITH flight_days AS (
    SELECT advertiser_id, supplier, planned_cost / (end_date - start_date + 1) AS share,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM booked_lines
    WHERE start_date <= end_date AND planned_cost IS NOT NULL
)
SELECT advertiser_id, supplier, week_year, week,
    coalesce(sum(share), 0) AS planned,
    coalesce(sum(spend), 0) AS actual,
    if(planned > 0.000001, actual / planned, NULL) AS delivery_ratio
FROM (
    SELECT *, year(day)::INTEGER AS week_year, ((dayofyear(day) + 6) // 7)::INTEGER AS week FROM flight_days
    UNION ALL BY NAME
    FROM spend_combined
)
GROUP BY advertiser_id, supplier, week_year, week
