SELECT advertiser_id, date_text, placement, billable_impressions FROM verification_daily
