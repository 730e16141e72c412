SELECT * RENAME (impr AS impressions, spend AS cost) FROM search_b_daily
