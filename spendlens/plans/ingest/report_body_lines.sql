-- The header, data and total lines of each download that has a usable header, with their counts.
-- uses: csv_file_lines
WITH lines AS (
    SELECT *,
        min(line_no) FILTER (fields[1] = 'Report Fields') OVER (PARTITION BY file_id) + 1 AS header_no
    FROM csv_file_lines
    WHERE kind = 'report'
), sections AS (
    SELECT *,
        min(fields) FILTER (line_no = header_no) OVER file AS header,
        min(line_no) FILTER (line_no > header_no AND line LIKE 'Grand Total:%') OVER file AS total_no
    FROM lines
    WINDOW file AS (PARTITION BY file_id)
)
SELECT *,
    CASE
        WHEN line_no = header_no THEN 'header'
        WHEN line_no = total_no THEN 'total'
        WHEN len(fields) = len(header) THEN 'good'
        ELSE 'damaged'
    END AS role,
    try_cast(regexp_extract(fields[list_position(header, 'Impressions')], '^-?\d+$') AS BIGINT) AS impressions,
    try_cast(regexp_extract(fields[list_position(header, 'Clicks')], '^-?\d+$') AS BIGINT) AS clicks
FROM sections
WHERE list_has_all(header, ['Placement', 'Impressions', 'Clicks'])
    AND line <> '' AND line_no BETWEEN header_no AND coalesce(total_no, line_no)
