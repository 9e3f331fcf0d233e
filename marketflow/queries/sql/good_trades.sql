-- The feed's trades that have a volume, a finite price and a listed symbol.
SELECT *, price * volume AS worth,
       timezone('UTC', ts) AS utc, timezone('UTC', ts)::DATE AS trade_date
FROM trades
WHERE volume IS NOT NULL AND isfinite(price) AND symbol IN (SELECT symbol FROM instruments)
