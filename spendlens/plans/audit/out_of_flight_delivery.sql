-- uses: booked_lines, served_rows
WITH flights AS (FROM booked_lines WHERE start_date <= end_date)
SELECT advertiser_id, code,
    CASE WHEN report_date < earliest THEN 'before' WHEN report_date > latest THEN 'after' ELSE 'between' END
        AS timing,
    count(DISTINCT report_date) AS day_count,
    min(report_date) AS first_date,
    max(report_date) AS last_date,
    sum(impressions)::BIGINT AS impressions
FROM served_rows AS served
JOIN (SELECT advertiser_id, code, min(start_date) AS earliest, max(end_date) AS latest FROM flights GROUP BY ALL)
    USING (advertiser_id, code)
WHERE impressions > 0 AND report_date IS NOT NULL AND NOT EXISTS (
    FROM flights
    WHERE flights.advertiser_id = served.advertiser_id AND flights.code = served.code
        AND report_date BETWEEN start_date AND end_date
)
GROUP BY ALL
