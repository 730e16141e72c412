-- Both search engines in one table, with each row's week.
SELECT *, year(report_date)::INTEGER AS week_year, ((dayofyear(report_date) + 6) // 7)::INTEGER AS week
FROM (
    SELECT 'a' AS engine, * FROM search_a_daily
    UNION ALL BY NAME
    SELECT 'b' AS engine, * RENAME (impr AS impressions, spend AS cost) FROM search_b_daily
)
