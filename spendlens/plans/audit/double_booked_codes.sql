-- uses: booked_lines
SELECT a.line_id, b.line_id AS other_line_id, advertiser_id, code,
    CASE WHEN a.start_date <= a.end_date AND b.start_date <= b.end_date
        THEN greatest(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1, 0)
    END::INTEGER AS overlap_days,
    a.supplier IS NOT DISTINCT FROM b.supplier AS same_supplier,
    a.cost_method IS NOT DISTINCT FROM b.cost_method AND a.rate IS NOT DISTINCT FROM b.rate
        AND a.planned_cost IS NOT DISTINCT FROM b.planned_cost AS same_terms
FROM booked_lines AS a
JOIN booked_lines AS b USING (advertiser_id, code)
WHERE a.line_id < b.line_id
