-- uses: running_worth
SELECT 'TOTAL' AS record_key, sum(worth) AS total_worth, sum(running_worth) AS compounded_worth
FROM running_worth
HAVING count(*) > 0
