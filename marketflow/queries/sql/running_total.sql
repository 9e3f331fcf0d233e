-- uses: running_worth
SELECT seq,
       sum(worth) OVER (ORDER BY seq) AS total_worth,
       sum(running_worth) OVER (ORDER BY seq) AS compounded_worth
FROM running_worth
