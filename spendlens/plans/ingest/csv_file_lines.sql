-- Every line of every landed CSV file, numbered from 1, with its unquoted fields.
SELECT *,
    list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda raw: nullif(
            if(raw LIKE '"%', replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), raw), ''
        )
    ) AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (
        SELECT * EXCLUDE (body), string_split(replace(ltrim(body, chr(65279)), e'\r\n', e'\n'), e'\n') AS lines
        FROM (SELECT 'report' AS kind, * FROM report_files UNION ALL SELECT 'verification', * FROM verification_files)
    )
)
