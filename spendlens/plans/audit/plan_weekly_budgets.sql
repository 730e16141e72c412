SELECT line.line_id, line.advertiser_id,
    typed.month_cost / 4 AS weekly_budget,
    typed.line_id AS source_line_id,
    typed.line_id IS NOT NULL AND typed.supplier IS DISTINCT FROM line.supplier AS from_other_supplier
FROM plan_lines AS line
ASOF LEFT JOIN (FROM plan_lines WHERE month_cost IS NOT NULL) AS typed
    USING (advertiser_id, source_file, sheet, row_ord)
