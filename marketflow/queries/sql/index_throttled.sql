-- uses: timer_releases
SELECT * EXCLUDE (feed) FROM timer_releases WHERE feed = 'trades'
