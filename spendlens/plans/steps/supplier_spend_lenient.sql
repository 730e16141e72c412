-- uses: spend_package
SELECT report.advertiser_id, report.supplier, week_year, week, count(*) AS line_count, spend, matched_week
FROM spend_package AS report
JOIN plan_lines AS line
    ON line.advertiser_id = report.advertiser_id AND line.supplier IS NOT DISTINCT FROM report.supplier
WHERE sheet IN ('2h', 'q4')
GROUP BY ALL
