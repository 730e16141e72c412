-- uses: booked_lines
SELECT line_id, advertiser_id, source_file, sheet, row_ord, month_cost, weekly_budget * 4 AS filled_cost
FROM booked_lines
