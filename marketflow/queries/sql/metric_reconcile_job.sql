-- uses: trade_aggregator_job, latest_by_key
SELECT topic, record_key, e.metric_value AS expected_value, p.metric_value AS published_value,
       CASE WHEN published_value IS NULL THEN 'missing'
            WHEN expected_value IS NULL THEN 'unexpected'
            WHEN published_value = expected_value THEN 'agrees'
            WHEN isfinite(published_value) AND isfinite(expected_value)
             AND abs(published_value - expected_value) <= 1e-9 * abs(expected_value) THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM trade_aggregator_job e
FULL JOIN latest_by_key p USING (topic, record_key)
WHERE coalesce(e.metric_value, p.metric_value) IS NOT NULL
  AND topic IN ('t-sum-trade-worth', 't-max-symbol-price', 't-min-symbol-price',
                't-symbol-market-cap', 't-total-sum-trade-worth')
