-- uses: booked_lines
SELECT *
FROM (
    SELECT line_id,
        unnest([
            if(coalesce(length(line_name), 0) < 6, 'no_code', NULL),
            if(length(line_name) >= 6 AND placement_number IS DISTINCT FROM code, 'number_mismatch', NULL),
            if(coalesce(trim(supplier, ' '), '') = '', 'no_supplier', NULL),
            if(cost_method IN ('CPMV', 'CPM', 'CPCV', 'CPA', 'Flat', 'Free'), NULL, 'unknown_method'),
            if(cost_method IN ('CPMV', 'CPM', 'CPCV') AND coalesce(rate, 0) <= 0, 'bad_rate', NULL),
            if(planned_cost >= 0, NULL, 'bad_planned_cost'),
            if(start_date IS NULL OR end_date IS NULL, 'unreadable_flight', NULL),
            if(start_date > end_date, 'reversed_flight', NULL)
        ]) AS problem,
        advertiser_id, source_file, sheet, row_ord
    FROM booked_lines
)
WHERE problem IS NOT NULL
