-- uses: report_body_lines
SELECT file_id, line_no, advertiser_id,
    CASE
        WHEN regexp_matches(day, '0000') THEN NULL
        WHEN regexp_full_match(day, '\d{4}-\d\d?-\d\d?') THEN try_strptime(day, '%Y-%m-%d')
        WHEN regexp_full_match(day, '\d{8}') THEN try_strptime(day, '%Y%m%d')
        WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{4}') THEN try_strptime(day, '%m-%d-%Y')
        WHEN regexp_full_match(day, '\d\d?-\d\d?-\d\d') THEN try_strptime(day[:-3] || '20' || day[-2:], '%m-%d-%Y')
    END::DATE AS report_date,
    fields[list_position(header, 'Site')] AS site,
    fields[list_position(header, 'Package/Roadblock')] AS package,
    fields[list_position(header, 'Placement')] AS placement,
    impressions,
    clicks,
    try_cast(regexp_extract(completions, '^-?\d+$') AS BIGINT) AS video_completions
FROM (
    SELECT *,
        replace(trim(fields[list_position(header, 'Date')], ' '), '/', '-') AS day,
        fields[least(list_position(header, 'Video Completions'), list_position(header, 'Video.Completions'))]
            AS completions
    FROM report_body_lines
    WHERE role = 'good'
)
