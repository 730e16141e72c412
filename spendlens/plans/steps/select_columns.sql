SELECT line_id, placement_number, supplier, cost_method, rate, planned_cost FROM plan_lines
