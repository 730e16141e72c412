-- uses: booked_lines
SELECT line_id, weekly_budget FROM booked_lines
