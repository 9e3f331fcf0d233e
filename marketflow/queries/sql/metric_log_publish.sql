-- uses: symbol_stats, market_cap_changelog, index_level_series
SELECT 't-sum-trade-worth' AS topic, symbol AS record_key,
       trade_count AS records, worth AS final_value
FROM symbol_stats
UNION ALL
SELECT 't-max-symbol-price', symbol, trade_count, high_price FROM symbol_stats
UNION ALL
SELECT 't-min-symbol-price', symbol, trade_count, low_price FROM symbol_stats
UNION ALL
SELECT 't-total-sum-trade-worth', 'TOTAL', sum(trade_count)::BIGINT, sum(worth)
FROM symbol_stats
HAVING count(*) > 0
UNION ALL
SELECT 't-symbol-market-cap', symbol, count(*), last(market_cap ORDER BY clock_ts, side, seq)
FROM market_cap_changelog
GROUP BY symbol
UNION ALL
SELECT 't-indexes', index_name, count(*), arg_max(index_level, seq)
FROM index_level_series
GROUP BY index_name
