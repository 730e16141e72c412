-- uses: feed_rows
SELECT DISTINCT advertiser_id, week_year, week FROM feed_rows
