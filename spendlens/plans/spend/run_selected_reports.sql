-- uses: spend_display, spend_budgeted, spend_video, spend_package
SELECT advertiser_id, supplier, week_year, week, report_kind, spend, start_date, end_date, matched_week, unknown_lines
FROM (
    SELECT 'display' AS report_kind, * FROM spend_display
    UNION ALL BY NAME SELECT 'budgeted' AS report_kind, * FROM spend_budgeted
    UNION ALL BY NAME SELECT 'video' AS report_kind, * FROM spend_video
    UNION ALL BY NAME SELECT 'package' AS report_kind, * FROM spend_package
)
SEMI JOIN advertisers USING (advertiser_id, report_kind)
