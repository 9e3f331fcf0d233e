-- uses: requests, logged_trades
SELECT correlation_id, reply_topic, count(*) AS attempts,
       min(seq) AS first_seq, max(seq) AS last_seq,
       list_sum(list(volume ORDER BY seq)[2:])::BIGINT AS extra_volume
FROM requests
JOIN logged_trades USING (seq)
GROUP BY correlation_id, reply_topic
HAVING attempts > 1
