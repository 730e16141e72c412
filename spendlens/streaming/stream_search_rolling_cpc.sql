-- uses: single_tactic_rows
SELECT advertiser_id, tactic, report_date + ahead AS window_end,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0) AS cost,
    coalesce(sum(cost), 0) / nullif(sum(clicks), 0) AS cpc
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS ahead FROM single_tactic_rows)
GROUP BY ALL
