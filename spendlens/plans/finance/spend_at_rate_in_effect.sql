-- uses: booked_lines, verified_rows
SELECT *, billable_impressions / 1000 * rate AS spend
FROM (
    SELECT line_id, media_property, week_year, week, advertiser_id, supplier, rate,
        coalesce(sum(billable_impressions), 0)::BIGINT AS billable_impressions
    FROM (
        FROM verified_rows
        JOIN booked_lines USING (advertiser_id, code)
        WHERE cost_method = 'CPMV' AND rate IS NOT NULL AND report_date BETWEEN start_date AND end_date
        QUALIFY rank() OVER (PARTITION BY advertiser_id, code, report_date ORDER BY start_date DESC, line_id DESC) = 1
    )
    GROUP BY ALL
)
