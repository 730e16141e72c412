SELECT line_id, line_name, left(line_name, 6) AS code FROM plan_lines
