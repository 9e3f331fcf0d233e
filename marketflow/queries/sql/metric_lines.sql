-- Each metric value as 'key = value', rounded from its shortest decimal form.
-- uses: metric_values
SELECT topic, seq,
       coalesce(record_key, 'null') || ' = ' || CASE
           WHEN isnan(metric_value) THEN 'NaN'
           WHEN isinf(metric_value) THEN if(metric_value < 0, '-Infinity', 'Infinity')
           ELSE if(signbit(metric_value), '-', '')
                || if(abs(metric_value) < 0.001, 0, abs(metric_value))::VARCHAR::DECIMAL(38, 2)
       END AS line
FROM metric_values
WHERE metric_value IS NOT NULL
