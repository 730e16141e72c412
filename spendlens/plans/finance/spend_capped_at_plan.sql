-- uses: line_spend_weekly
SELECT *,
    round(payable_to_date - lag(payable_to_date, 1, 0) OVER (PARTITION BY line_id ORDER BY week_year, week), 6)
        AS payable
FROM (
    SELECT line_id, week_year, week, advertiser_id, spend,
        sum(spend) OVER (PARTITION BY line_id ORDER BY week_year, week) AS spend_to_date,
        if(planned_cost IS NULL, spend_to_date, least(spend_to_date, greatest(planned_cost, 0))) AS payable_to_date
    FROM line_spend_weekly
    JOIN (SELECT line_id, planned_cost FROM plan_lines) USING (line_id)
    WHERE spend <> 0
)
