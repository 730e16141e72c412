-- uses: spend_display, spend_budgeted, spend_video, spend_package
WITH tallies AS (
    SELECT advertiser_id, report_kind, count(*) AS all_rows, count(spend) AS priced_rows, sum(spend) AS total_spend
    FROM (
        SELECT advertiser_id, 'display' AS report_kind, spend FROM spend_display
        UNION ALL SELECT advertiser_id, 'budgeted', spend FROM spend_budgeted
        UNION ALL SELECT advertiser_id, 'video', spend FROM spend_video
        UNION ALL SELECT advertiser_id, 'package', spend FROM spend_package
    )
    GROUP BY ALL
)
SELECT advertiser_id, report_kind,
    CASE
        WHEN all_rows > 0 THEN 'written'
        WHEN report_kind IN ('display', 'budgeted', 'video', 'package') THEN 'empty'
        ELSE 'skipped'
    END AS status,
    coalesce(all_rows, 0) AS report_rows,
    coalesce(all_rows - priced_rows, 0) AS null_spend_rows,
    total_spend
FROM advertisers
LEFT JOIN tallies USING (advertiser_id, report_kind)
