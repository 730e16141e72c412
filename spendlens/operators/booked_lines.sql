-- Plan lines with their code, flight and inherited weekly budget.
-- uses: year_first_dates
SELECT line.*,
    left(line_name, 6) AS code,
    starts.day AS start_date,
    ends.day AS end_date,
    abs((dayofyear(ends.day) + 6) // 7 - (dayofyear(starts.day) + 6) // 7)::INTEGER AS flight_weeks,
    if(flight_weeks = 0, 1, flight_weeks) AS divisor,
    last_value(month_cost IGNORE NULLS) OVER (
        PARTITION BY advertiser_id, source_file, sheet ORDER BY row_ord
    ) / 4 AS weekly_budget
FROM plan_lines AS line
LEFT JOIN year_first_dates AS starts ON starts.text = flight_start
LEFT JOIN year_first_dates AS ends ON ends.text = flight_end
