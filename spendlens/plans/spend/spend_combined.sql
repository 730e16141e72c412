-- uses: line_spend_weekly
SELECT *,
    make_date(week_year, 1, 1) + 7 * (week - 1) AS start_date,
    least(start_date + 6, make_date(week_year, 12, 31)) AS end_date
FROM (
    SELECT advertiser_id, supplier, week_year, week,
        round(sum(spend), 9) AS spend,
        count(*) - count(spend) AS unpriced_lines
    FROM line_spend_weekly
    GROUP BY ALL
)
