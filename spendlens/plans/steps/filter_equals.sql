SELECT advertiser_id, account, report_date, campaign, impressions, clicks, cost, landed_at
FROM search_a_daily
JOIN advertisers USING (advertiser_id)
WHERE account = local_account
