-- Ad-server rows with their code and week.
SELECT *,
    left(placement, 6) AS code,
    year(report_date)::INTEGER AS week_year,
    ((dayofyear(report_date) + 6) // 7)::INTEGER AS week
FROM ad_server_daily
