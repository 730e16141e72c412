-- uses: line_spend_weekly
SELECT advertiser_id, volume,
    concat('advertiser_id=', advertiser_id, if(volume > 1, '.volume-' || volume, ''), '.xlsx') AS file_name,
    count(*) AS line_weeks,
    count(*) - count(spend) AS unpriced_line_weeks,
    sum(spend) AS spend
FROM (
    SELECT advertiser_id, spend,
        row_number() OVER (PARTITION BY advertiser_id ORDER BY week_year, week, line_id) AS place,
        ((place - 1) // 100000 + 1)::INTEGER AS volume
    FROM line_spend_weekly
)
GROUP BY advertiser_id, volume
