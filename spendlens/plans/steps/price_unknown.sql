-- uses: line_spend_weekly
SELECT line_id, week_year, week, cost_method, price_status FROM line_spend_weekly WHERE spend IS NULL
