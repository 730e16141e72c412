-- uses: booked_lines, line_spend_weekly
SELECT advertiser_id, code, line_count,
    count(*) FILTER (charges > 1) AS weeks_billed_twice,
    sum(charged) AS billed,
    sum(charged - dearest) AS overbilled
FROM (
    SELECT advertiser_id, code, line_count, week_year, week,
        count(*) AS charges, sum(spend) AS charged, max(spend) AS dearest
    FROM line_spend_weekly
    JOIN (SELECT line_id, code, count(*) OVER (PARTITION BY advertiser_id, code) AS line_count FROM booked_lines)
        USING (line_id)
    WHERE line_count > 1 AND spend > 0 AND cost_method <> 'CPA'
    GROUP BY ALL
)
GROUP BY ALL
