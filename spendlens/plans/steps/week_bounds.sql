-- uses: distinct_weeks
SELECT *,
    make_date(week_year, 1, 1) + 7 * (week - 1) AS start_date,
    least(start_date + 6, make_date(week_year, 12, 31)) AS end_date
FROM distinct_weeks
