-- uses: export_spend_csv
SELECT advertiser_id, supplier, week_year, week, spend, row_no FROM export_spend_csv
