-- uses: booked_lines, verified_rows
SELECT line_id, threshold_pct, advertiser_id,
    min(landed_at) AS alert_at, arg_min(spent, landed_at) AS spend_at_alert, planned_cost
FROM (
    SELECT *, unnest([80, 100]) AS threshold_pct
    FROM (
        SELECT *, sum(billable_impressions) OVER (PARTITION BY line_id ORDER BY landed_at) / 1000 * rate AS spent
        FROM booked_lines
        JOIN verified_rows USING (advertiser_id, code)
        WHERE cost_method = 'CPMV' AND rate > 0 AND planned_cost > 0
    )
)
WHERE round(spent - planned_cost * threshold_pct / 100, 9) >= 0
GROUP BY ALL
