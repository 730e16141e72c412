-- uses: served_rows
WITH daily AS (
    SELECT advertiser_id, code, report_date, placement, left(package, 6) AS package_code
    FROM served_rows
    WHERE report_date IS NOT NULL AND placement IS NOT NULL AND package IS NOT NULL
    GROUP BY advertiser_id, code, report_date, placement, package_code
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_id, code, report_date
        ORDER BY coalesce(sum(impressions), 0) DESC, placement, package_code
    ) = 1
), changes AS (
    FROM daily
    WINDOW by_day AS (PARTITION BY advertiser_id, code ORDER BY report_date)
    QUALIFY placement IS DISTINCT FROM lag(placement) OVER by_day OR package_code <> lag(package_code) OVER by_day
)
SELECT advertiser_id, code, (row_number() OVER by_day)::INTEGER AS version_no, placement, package_code,
    report_date AS valid_from, lead(report_date) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY advertiser_id, code ORDER BY report_date)
