-- uses: spend_totals
SELECT total_spend, report_rows, null_spend_rows FROM spend_totals WHERE level = 'all'
