-- Every line in every week, the null week included, where a null addend voids a weekly sum.
-- uses: booked_lines, served_rows, verified_rows
WITH served AS (
    SELECT advertiser_id, code, week_year, week,
        if(count(impressions) = count(*), sum(impressions), NULL) AS impressions,
        if(count(video_completions) = count(*), sum(video_completions), NULL) AS video_completions
    FROM served_rows GROUP BY ALL
), verified AS (
    SELECT advertiser_id, code, week_year, week,
        if(count(billable_impressions) = count(*), sum(billable_impressions), NULL) AS billable
    FROM verified_rows GROUP BY ALL
), weeks AS (
    SELECT advertiser_id, week_year, week FROM served
    UNION
    SELECT advertiser_id, week_year, week FROM verified
)
SELECT line.advertiser_id, line.supplier, line.sheet, line.sheet_no, line.cost_method, w.week_year, w.week,
    make_date(w.week_year, 1, 1) + 7 * (w.week - 1) AS week_start,
    least(week_start + 6, make_date(w.week_year, 12, 31)) AS week_end,
    CASE cost_method
        WHEN 'CPMV' THEN coalesce(billable, 0) / 1000 * rate
        WHEN 'CPM' THEN coalesce(impressions, 0) / 1000 * rate
        WHEN 'CPCV' THEN video_completions * rate
        WHEN 'CPA' THEN weekly_budget
        WHEN 'Flat' THEN if(billable > 0, planned_cost / divisor, 0)
        WHEN 'Free' THEN 0
    END AS price
FROM booked_lines AS line
JOIN weeks AS w ON w.advertiser_id = line.advertiser_id
LEFT JOIN served AS s ON s.advertiser_id = line.advertiser_id AND s.code IS NOT DISTINCT FROM line.code
    AND s.week_year = w.week_year AND s.week = w.week
LEFT JOIN verified AS v ON v.advertiser_id = line.advertiser_id AND v.code IS NOT DISTINCT FROM line.code
    AND v.week_year = w.week_year AND v.week = w.week
