-- uses: index_throttled
SELECT * EXCLUDE (limit_seconds) FROM index_throttled WHERE limit_seconds = 10
