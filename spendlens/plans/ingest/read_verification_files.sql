-- uses: csv_file_lines
WITH lines AS (
    SELECT file_id, line_no, advertiser_id,
        list_transform(fields, lambda field: nullif(field, 'NA')) AS cells,
        min(fields) FILTER (line_no = 1) OVER (PARTITION BY file_id) AS header
    FROM csv_file_lines
    WHERE kind = 'verification'
)
SELECT file_id, line_no, advertiser_id,
    CASE
        WHEN regexp_matches(day, '0000') THEN NULL
        WHEN regexp_full_match(day, '\d\d?-\d\d?-\d{4}') THEN try_strptime(day, '%m-%d-%Y')
        WHEN regexp_full_match(day, '\d\d?-\d\d?-\d\d') THEN try_strptime(day[:-3] || '20' || day[-2:], '%m-%d-%Y')
    END::DATE AS report_date,
    cells[list_position(header, 'Campaign Name')] AS campaign,
    cells[list_position(header, 'Media Property')] AS media_property,
    cells[list_position(header, 'Placement Name')] AS placement,
    try_cast(regexp_extract(cells[list_position(header, 'Billable Impressions')], '^-?\d+$') AS BIGINT)
        AS billable_impressions
FROM (SELECT *, replace(trim(cells[list_position(header, 'Date')], ' '), '/', '-') AS day FROM lines)
WHERE line_no > 1 AND len(cells) = len(header)
    AND list_has_all(header, ['Date', 'Placement Name', 'Billable Impressions'])
