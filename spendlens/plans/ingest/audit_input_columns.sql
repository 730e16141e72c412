-- For tables that are each a single file with all their columns.
SELECT table_name, column_name, row_count, row_count - filled_rows AS null_rows,
    (filled_rows > 0)::BIGINT AS filled_files, (filled_rows = 0)::BIGINT AS blank_files, 0::BIGINT AS absent_files
FROM (
    UNPIVOT (
        SELECT 'advertisers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM advertisers
        UNION ALL BY NAME
        SELECT 'plan_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM plan_lines
        UNION ALL BY NAME
        SELECT 'ad_server_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ad_server_daily
        UNION ALL BY NAME
        SELECT 'verification_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM verification_daily
        UNION ALL BY NAME
        SELECT 'search_a_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM search_a_daily
        UNION ALL BY NAME
        SELECT 'search_b_daily' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM search_b_daily
        UNION ALL BY NAME
        SELECT 'campaign_tactics' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM campaign_tactics
    ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows
)
WHERE row_count > 0
