-- Verification rows with their month-first date, code and week.
SELECT * EXCLUDE (m, d, y),
    try_cast(if(length(y) = 2, '20' || y, nullif(y, '0000')) || '-' || m || '-' || d AS DATE) AS report_date,
    left(placement, 6) AS code,
    year(report_date)::INTEGER AS week_year,
    ((dayofyear(report_date) + 6) // 7)::INTEGER AS week
FROM (
    SELECT *, unnest(regexp_extract(date_text, '^ *(\d\d?)[/-](\d\d?)[/-](\d{4}|\d\d) *$', ['m', 'd', 'y']))
    FROM verification_daily
)
