-- uses: csv_file_lines
WITH preamble AS (
    SELECT file_id, line_no, fields[1] AS setting, fields[2] AS value
    FROM csv_file_lines
    WHERE kind = 'report'
    QUALIFY line_no < min(line_no) FILTER (fields[1] = 'Report Fields') OVER (PARTITION BY file_id)
), settings AS (
    SELECT file_id,
        first(value ORDER BY line_no) FILTER (setting = 'Date/Time Generated') AS run_at,
        first(value ORDER BY line_no) FILTER (setting = 'Report Time Zone') AS time_zone,
        list_transform(
            string_split(first(value ORDER BY line_no) FILTER (setting = 'Date Range'), ' - '),
            lambda day: try_strptime(
                regexp_replace(replace(trim(day, ' '), '/', '-'), '-(\d\d)$', '-20\1'), '%m-%d-%Y'
            )::DATE
        ) AS days,
        first(value ORDER BY line_no) FILTER (setting = 'Campaign') AS campaign_filter
    FROM preamble
    GROUP BY file_id
)
SELECT file_id, advertiser_id,
    try_strptime(regexp_replace(run_at, '/(\d+) ', '/20\1 '), '%m/%d/%Y %I:%M %p') AS generated_at,
    time_zone,
    if(len(days) = 2, days[1], NULL) AS range_start,
    if(len(days) = 2, days[2], NULL) AS range_end,
    nullif(regexp_replace(campaign_filter, '^Equals:', ''), '') AS campaign,
    row_number() OVER (PARTITION BY advertiser_id, file_name ORDER BY landed_at DESC, file_id DESC) = 1 AS is_newest,
    if(body IS NULL, NULL, nullif(min(file_id) OVER (PARTITION BY advertiser_id, body), file_id)) AS copy_of
FROM report_files
LEFT JOIN settings USING (file_id)
