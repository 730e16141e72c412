-- uses: fill_zero
SELECT advertiser_id, code, week_year, week,
    if(impressions = 0, 0, billable_impressions / impressions) AS billable_share
FROM fill_zero
