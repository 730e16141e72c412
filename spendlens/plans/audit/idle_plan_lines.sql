-- uses: booked_lines, feed_rows
WITH live AS (
    SELECT advertiser_id, code, report_date FROM feed_rows WHERE impressions > 0 OR billable_impressions > 0
    UNION
    SELECT advertiser_id, left(package, 6), report_date FROM feed_rows WHERE impressions > 0
)
SELECT line_id, advertiser_id, code, supplier, cost_method, planned_cost, start_date, end_date,
    count(report_date) > 0 AS delivered_outside
FROM booked_lines
LEFT JOIN live USING (advertiser_id, code)
WHERE start_date <= end_date
GROUP BY ALL
HAVING count(*) FILTER (report_date BETWEEN start_date AND end_date) = 0
