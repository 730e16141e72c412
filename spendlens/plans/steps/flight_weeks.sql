-- uses: booked_lines
SELECT line_id, start_date, end_date, flight_weeks FROM booked_lines
