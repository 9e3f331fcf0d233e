-- uses: positive_trades
WITH path AS (
    SELECT symbol, seq, price, row_number() OVER so_far AS step, max(price) OVER so_far AS peak,
           1 - price / peak AS drawdown
    FROM positive_trades
    WINDOW so_far AS (PARTITION BY symbol ORDER BY ts, seq)
), trough AS (
    SELECT * FROM path
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, step) = 1
)
SELECT t.symbol, t.drawdown AS max_drawdown,
       arg_min(p.seq, p.step) FILTER (p.step < t.step AND p.price = t.peak) AS peak_seq,
       if(t.drawdown > 0, t.seq, NULL) AS trough_seq,
       arg_min(p.seq, p.step) FILTER (p.step > t.step AND p.price >= t.peak) AS recovery_seq
FROM trough t
LEFT JOIN path p ON p.symbol = t.symbol AND t.drawdown > 0
GROUP BY t.symbol, t.drawdown, t.seq
