-- Dated search rows, each with the least tactic that its campaign is mapped to.
-- uses: search_rows
SELECT *
FROM search_rows
LEFT JOIN (
    SELECT advertiser_id, campaign, min(tactic) AS tactic FROM campaign_tactics GROUP BY ALL
) USING (advertiser_id, campaign)
WHERE report_date IS NOT NULL
