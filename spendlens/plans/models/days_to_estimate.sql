-- The rows of estimate_billable_impressions without the estimate.
-- uses: stream_reconcile_delivery
SELECT advertiser_id, code, report_date, impressions, billable_impressions
FROM stream_reconcile_delivery
WHERE report_date > DATE '2017-11-30' AND impressions > 0
