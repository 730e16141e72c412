-- uses: booked_lines, year_first_dates
SELECT line_id, advertiser_id, code, start_date, end_date,
    abs(end_date - start_date)::INTEGER AS flight_days,
    flight_weeks,
    (1 + abs(
        53 * (year(end_date) - year(start_date)) + (dayofyear(end_date) + 6) // 7 - (dayofyear(start_date) + 6) // 7
    ))::INTEGER AS weeks_touched,
    CASE WHEN flight_weeks IS NOT NULL AND opens.day IS NOT NULL AND closes.day IS NOT NULL
        THEN least(start_date, end_date) >= opens.day AND greatest(start_date, end_date) <= closes.day
    END AS inside_campaign
FROM booked_lines
LEFT JOIN year_first_dates AS opens ON opens.text = campaign_start
LEFT JOIN year_first_dates AS closes ON closes.text = campaign_end
