SELECT seq, ts, 't-outstanding-shares' AS topic, symbol AS record_key,
       printf('%08X', shares::BIGINT & 4294967295) AS payload_hex
FROM share_updates
WHERE symbol IN (SELECT symbol FROM instruments)
