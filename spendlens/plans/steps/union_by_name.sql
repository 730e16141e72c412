-- uses: search_rows
SELECT advertiser_id, report_date, campaign, impressions, clicks, cost, landed_at FROM search_rows
