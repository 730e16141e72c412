-- uses: spend_combined
SELECT advertiser_id, supplier, week_year, week, spend,
    if(lag(end_date) OVER calendar = start_date - 1, lag(spend) OVER calendar, NULL) AS previous_spend,
    spend / nullif(previous_spend, 0) AS growth_factor,
    avg(spend) OVER (calendar RANGE 3 PRECEDING) AS four_week_mean,
    spend / nullif(round(sum(spend) OVER (PARTITION BY advertiser_id, week_year, week), 9), 0) AS week_share
FROM spend_combined
WINDOW calendar AS (PARTITION BY advertiser_id, supplier ORDER BY week_year * 53 + week)
