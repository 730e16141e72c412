SELECT package, placement, impressions, clicks, video_completions, landed_at FROM ad_server_daily
