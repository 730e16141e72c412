-- uses: verified_rows
SELECT advertiser_id, code, week_year, week,
    if(count(billable_impressions) = count(*), sum(billable_impressions), NULL)::BIGINT AS billable_impressions
FROM verified_rows
GROUP BY ALL
