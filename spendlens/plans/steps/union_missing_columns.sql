-- uses: search_rows
SELECT * EXCLUDE (engine, week_year, week), engine FROM search_rows
