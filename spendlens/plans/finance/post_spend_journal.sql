-- uses: booked_lines, feed_rows
WITH arrivals AS (
    SELECT *, date_trunc('week', landed_at)::DATE + 7 AS first_run
    FROM feed_rows
    WHERE code IS NOT NULL AND report_date IS NOT NULL
),
-- A run that sees nothing new of an advertiser's week changes none of its balances.
runs AS (
    SELECT DISTINCT advertiser_id, week_year, week, first_run AS run_date FROM arrivals
),
seen AS (
    SELECT advertiser_id, week_year, week, run_date, code,
        sum(impressions) AS impressions,
        sum(video_completions) AS video_completions,
        sum(billable_impressions) AS billable_impressions
    FROM runs JOIN arrivals USING (advertiser_id, week_year, week)
    WHERE first_run <= run_date
    GROUP BY ALL
),
balances AS (
    SELECT advertiser_id, supplier, week_year, week, run_date,
        coalesce(sum(CASE cost_method
            WHEN 'CPMV' THEN billable_impressions / 1000 * rate
            WHEN 'CPM' THEN impressions / 1000 * rate
            WHEN 'CPCV' THEN video_completions * rate
            WHEN 'CPA' THEN weekly_budget
            WHEN 'Flat' THEN if(billable_impressions > 0, planned_cost / divisor, 0)
        END::DECIMAL(38, 9)), 0) AS balance
    FROM booked_lines
    JOIN runs USING (advertiser_id)
    LEFT JOIN seen USING (advertiser_id, week_year, week, run_date, code)
    GROUP BY ALL
),
changes AS (
    SELECT *, round(balance - lag(balance, 1, 0) OVER account, 6) AS amount
    FROM balances
    WINDOW account AS (PARTITION BY advertiser_id, supplier, week_year, week ORDER BY run_date)
)
SELECT advertiser_id, supplier, week_year, week, run_date,
    if(
        run_date = min(run_date) OVER (PARTITION BY advertiser_id, supplier, week_year, week), 'original', 'adjustment'
    ) AS kind,
    amount::DOUBLE AS amount,
    balance::DOUBLE AS balance
FROM changes
WHERE amount <> 0
