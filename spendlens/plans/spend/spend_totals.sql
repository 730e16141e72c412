-- uses: spend_package
SELECT CASE grouping(advertiser_id, supplier) WHEN 0 THEN 'supplier' WHEN 1 THEN 'advertiser' ELSE 'all' END AS level,
    advertiser_id,
    supplier,
    sum(spend) AS total_spend,
    count(*) AS report_rows,
    count(*) - count(spend) AS null_spend_rows
FROM spend_package
GROUP BY ROLLUP (advertiser_id, supplier)
