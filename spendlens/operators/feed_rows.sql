-- Both delivery feeds in one table.
-- uses: served_rows, verified_rows
SELECT 'ad_server' AS feed, * FROM served_rows
UNION ALL BY NAME
SELECT 'verification' AS feed, * FROM verified_rows
