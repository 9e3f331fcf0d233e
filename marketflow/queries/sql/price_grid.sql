-- uses: positive_trades
WITH slots AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 15 MINUTE, utc) AS slot,
           count(*) AS trades, last(price ORDER BY ts, seq) AS price
    FROM positive_trades
    GROUP BY ALL
), grid AS (
    SELECT symbol, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
    FROM slots
    GROUP BY symbol, trade_date
)
SELECT g.symbol, timezone('UTC', g.slot) AS slot_start,
       if(g.slot = s.slot, trades, 0) AS trade_count, price,
       (date_diff('minute', s.slot, g.slot) // 15)::INT AS stale_slots
FROM grid g
ASOF JOIN slots s ON g.symbol = s.symbol AND g.slot >= s.slot
