-- uses: spend_combined, search_rows
SELECT *,
    round(media_spend + search_a_cost + search_b_cost, 9) AS total_cost,
    (search_a_cost + search_b_cost) / nullif(total_cost, 0) AS search_share,
    sum(total_cost) OVER (PARTITION BY advertiser_id, week_year ORDER BY week) AS year_to_date
FROM (
    SELECT advertiser_id, week_year, week,
        coalesce(sum(spend), 0) AS media_spend,
        coalesce(sum(cost) FILTER (engine = 'a'), 0) AS search_a_cost,
        coalesce(sum(cost) FILTER (engine = 'b'), 0) AS search_b_cost
    FROM (FROM spend_combined UNION ALL BY NAME FROM search_rows)
    WHERE week IS NOT NULL
    GROUP BY ALL
)
