-- uses: timer_releases
SELECT * EXCLUDE (feed, limit_seconds)
FROM timer_releases
WHERE feed = 'trade_log' AND limit_seconds = 10
