-- uses: spend_combined, feed_rows
SELECT advertiser_id, supplier, week_year, week, spend, unpriced_lines, last_landed_at
FROM spend_combined
JOIN (
    SELECT advertiser_id, week_year, week, max(landed_at) AS last_landed_at
    FROM feed_rows WHERE code IS NOT NULL GROUP BY ALL
) USING (advertiser_id, week_year, week)
