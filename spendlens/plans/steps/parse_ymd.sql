-- uses: booked_lines
SELECT line_id, flight_start, flight_end, start_date, end_date FROM booked_lines
