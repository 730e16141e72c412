-- uses: strict_ledger
SELECT advertiser_id, supplier, week_year, week,
    if(count(price) FILTER (cost_method IN ('CPMV', 'Flat', 'Free')) = count(*), sum(price), NULL) AS spend
FROM strict_ledger
WHERE sheet IN ('2h', 'q4')
GROUP BY ALL
