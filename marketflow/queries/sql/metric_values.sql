-- Each record of the metric logs once, with the double in its payload if that has eight bytes.
SELECT topic, seq, ts, record_key, payload,
       if(bits < 0, -1, 1) * CASE (bits >> 52) & 2047
           WHEN 2047 THEN if(fraction = 0, 'Infinity', 'NaN')::DOUBLE
           WHEN 0 THEN fraction * pow(2, -1074)
           ELSE (1 + fraction / pow(2, 52)) * pow(2, ((bits >> 52) & 2047) - 1023)
       END AS metric_value
FROM (
    SELECT DISTINCT *,
           CASE WHEN octet_length(payload) = 8 THEN payload::BIT::BIGINT END AS bits,
           bits & 4503599627370495 AS fraction
    FROM metric_log
)
