-- uses: submission_receiver_job
SELECT destination, count(*) AS trade_count, count(DISTINCT symbol) AS instrument_count,
       sum(volume)::BIGINT AS volume, min(seq) AS first_seq, max(seq) AS last_seq
FROM submission_receiver_job
JOIN logged_trades USING (seq)
GROUP BY destination
