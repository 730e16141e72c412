-- uses: spend_package
SELECT supplier, sum(spend) AS total_spend, count(*) AS report_rows, count(*) - count(spend) AS null_spend_rows
FROM spend_package
GROUP BY supplier
