-- uses: metric_values
SELECT topic, seq, ts, record_key,
       CASE WHEN record_key IS NULL OR octet_length(payload) <> 8 THEN 'malformed'
            WHEN payload IS NULL THEN 'delete' ELSE 'value' END AS status,
       if(status = 'value', metric_value, NULL) AS metric_value
FROM metric_values
