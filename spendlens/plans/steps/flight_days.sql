-- uses: plan_flights
SELECT line_id, start_date, end_date, flight_days FROM plan_flights
