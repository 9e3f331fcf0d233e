-- The accepted records of the trade log.
-- uses: trade_log_ingest
SELECT * EXCLUDE (status), price * volume AS worth, timezone('UTC', ts)::DATE AS trade_date
FROM trade_log_ingest
WHERE status = 'accepted'
