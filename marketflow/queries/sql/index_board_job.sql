-- uses: latest_by_key, metric_lines
SELECT record_key AS index_name, seq, metric_value AS index_level, line
FROM latest_by_key
LEFT JOIN metric_lines USING (topic, seq)
WHERE topic = 't-indexes'
