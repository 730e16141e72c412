-- The rows of cluster_delivery_shapes without the clusters.
-- uses: booked_lines, served_rows
SELECT line_id, advertiser_id,
    [sum(if(fifth = 0, share, 0)), sum(if(fifth = 1, share, 0)), sum(if(fifth = 2, share, 0)),
     sum(if(fifth = 3, share, 0)), sum(if(fifth = 4, share, 0))] AS shares
FROM (
    SELECT line_id, advertiser_id,
        5 * (report_date - start_date) // (end_date - start_date + 1) AS fifth,
        impressions / sum(impressions) OVER (PARTITION BY line_id) AS share
    FROM booked_lines
    JOIN served_rows USING (advertiser_id, code)
    WHERE end_date - start_date + 1 >= 20 AND impressions > 0 AND report_date BETWEEN start_date AND end_date
)
GROUP BY ALL
