-- uses: weekly_delivery
SELECT advertiser_id, week_year, week,
    (row_number() OVER (same_week ORDER BY clicks DESC, impressions, code))::INTEGER AS rank_no,
    code, clicks, impressions,
    clicks / sum(clicks) OVER same_week AS click_share
FROM weekly_delivery
WHERE clicks > 0
WINDOW same_week AS (PARTITION BY advertiser_id, week_year, week)
QUALIFY rank_no <= 5
