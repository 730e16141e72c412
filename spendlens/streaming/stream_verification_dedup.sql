-- uses: verified_rows
SELECT DISTINCT advertiser_id, report_date, campaign, media_property, placement, billable_impressions
FROM verified_rows
WHERE report_date IS NOT NULL
