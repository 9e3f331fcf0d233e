SELECT symbol, seq, ts, shares
FROM share_updates
WHERE symbol IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY symbol) AND shares IS NOT NULL
