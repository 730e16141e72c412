-- The rows of classify_campaign_tactic without the prediction.
-- uses: search_rows
SELECT advertiser_id, campaign, if(count(DISTINCT tactic) = 1, min(tactic), NULL) AS mapped_tactic
FROM (SELECT DISTINCT advertiser_id, campaign FROM search_rows WHERE campaign IS NOT NULL)
LEFT JOIN campaign_tactics USING (advertiser_id, campaign)
GROUP BY ALL
