-- uses: verified_rows
WITH checked AS (
    SELECT advertiser_id, 'ad_server' AS feed, report_date, placement AS name, impressions, clicks,
        0::DOUBLE AS amount, row_number() OVER (PARTITION BY feed_row) AS copy_no
    FROM ad_server_daily AS feed_row
    UNION ALL
    SELECT advertiser_id, 'verification', report_date, placement, billable_impressions, 0, 0,
        row_number() OVER (PARTITION BY feed_row)
    FROM verified_rows AS feed_row
    UNION ALL
    SELECT advertiser_id, 'search_a', report_date, campaign, impressions, clicks, cost,
        row_number() OVER (PARTITION BY feed_row)
    FROM search_a_daily AS feed_row
    UNION ALL
    SELECT advertiser_id, 'search_b', report_date, campaign, impr, clicks, spend,
        row_number() OVER (PARTITION BY feed_row)
    FROM search_b_daily AS feed_row
)
SELECT advertiser_id, feed,
    CASE
        WHEN report_date IS NULL THEN 'bad_date'
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name'
        WHEN impressions IS NULL OR clicks IS NULL OR amount IS NULL THEN 'null_measure'
        WHEN impressions < 0 OR clicks < 0 OR amount < 0 THEN 'negative_measure'
        WHEN clicks > impressions THEN 'clicks_over_impressions'
        WHEN copy_no > 1 THEN 'repeat'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count
FROM checked
GROUP BY ALL
