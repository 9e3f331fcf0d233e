-- Each symbol's last share update of every date.
SELECT symbol, timezone('UTC', ts)::DATE AS trade_date, last(shares ORDER BY ts, seq) AS shares
FROM share_updates
GROUP BY ALL
