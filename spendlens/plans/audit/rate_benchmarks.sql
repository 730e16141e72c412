SELECT line_id, advertiser_id, supplier, cost_method, rate,
    count(*) OVER peers AS peer_lines,
    median(rate) OVER peers AS median_rate,
    (rank() OVER (peers ORDER BY rate) - 1) / peer_lines AS cheaper_share,
    rate / median_rate AS rate_index
FROM plan_lines
WHERE supplier IS NOT NULL AND rate > 0 AND cost_method IN ('CPMV', 'CPM', 'CPCV')
WINDOW peers AS (PARTITION BY supplier, cost_method)
