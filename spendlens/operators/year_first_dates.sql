-- Every date text in the plan and the verification feed that reads year-first, with its day.
SELECT text, coalesce(
    try_strptime(regexp_extract(replace(text, '/', '-'), '^ *(\d{4}-\d\d?-\d\d?) *$', 1), '%Y-%m-%d'),
    try_strptime(regexp_extract(text, '^ *(\d{8}) *$', 1), '%Y%m%d')
)::DATE AS day
FROM (
    SELECT unnest([flight_start, flight_end, campaign_start, campaign_end]) AS text FROM plan_lines
    UNION
    SELECT date_text FROM verification_daily
)
WHERE year(day) > 0
