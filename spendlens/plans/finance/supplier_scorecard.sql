-- uses: line_spend_weekly
SELECT supplier,
    count(DISTINCT advertiser_id) AS advertiser_count,
    count(DISTINCT line_id) AS line_count,
    coalesce(sum(spend) FILTER (cost_method = 'CPMV'), 0) AS cpmv_spend,
    coalesce(sum(spend) FILTER (cost_method = 'CPM'), 0) AS cpm_spend,
    coalesce(sum(spend) FILTER (cost_method = 'CPCV'), 0) AS cpcv_spend,
    coalesce(sum(spend) FILTER (cost_method = 'CPA'), 0) AS cpa_spend,
    coalesce(sum(spend) FILTER (cost_method = 'Flat'), 0) AS flat_spend,
    coalesce(round(sum(spend), 9), 0) AS total_spend,
    total_spend / nullif(sum(total_spend) OVER (), 0) AS spend_share,
    max(advertiser_spend) / nullif(total_spend, 0) AS top_advertiser_share,
    total_spend / nullif(sum(clicks), 0) AS cost_per_click
FROM (
    SELECT *, coalesce(sum(spend) OVER (PARTITION BY supplier, advertiser_id), 0) AS advertiser_spend
    FROM line_spend_weekly
)
GROUP BY supplier
