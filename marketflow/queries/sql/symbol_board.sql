-- uses: latest_by_key
SELECT symbol, code, ordinal,
       max(metric_value) FILTER (topic = 't-sum-trade-worth') AS worth,
       max(metric_value) FILTER (topic = 't-max-symbol-price') AS high_price,
       max(metric_value) FILTER (topic = 't-min-symbol-price') AS low_price,
       max(metric_value) FILTER (topic = 't-symbol-market-cap') AS market_cap
FROM latest_by_key
JOIN instruments ON symbol = record_key
WHERE topic IN (
    't-sum-trade-worth', 't-max-symbol-price', 't-min-symbol-price', 't-symbol-market-cap'
)
GROUP BY ALL
