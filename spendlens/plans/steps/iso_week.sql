SELECT report_date, count(*) AS row_count,
    isoyear(report_date)::INTEGER AS week_year, weekofyear(report_date)::INTEGER AS week
FROM ad_server_daily
GROUP BY ALL
