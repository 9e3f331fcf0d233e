-- uses: metric_lines
SELECT topic, seq, 'W: ' || line AS line
FROM metric_lines
WHERE topic IN ('t-sum-trade-worth', 't-total-sum-trade-worth')
