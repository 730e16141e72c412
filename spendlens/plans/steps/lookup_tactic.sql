-- uses: campaign_weekly
SELECT weekly.*, tactic
FROM campaign_weekly AS weekly
LEFT JOIN campaign_tactics AS mapping
    ON mapping.advertiser_id = weekly.advertiser_id AND mapping.campaign IS NOT DISTINCT FROM weekly.campaign
