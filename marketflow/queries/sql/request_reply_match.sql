-- uses: requests, replies
SELECT q.seq, q.ts, q.correlation_id, reply_topic,
       if(a.seq IS NULL, 'timed_out', 'replied') AS status,
       a.seq AS reply_seq, epoch_ms(a.ts) - epoch_ms(q.ts) AS latency_ms
FROM requests q
LEFT JOIN replies a
  ON a.correlation_id = q.correlation_id AND a.topic = reply_topic
 AND epoch_ms(a.ts) BETWEEN epoch_ms(q.ts) AND epoch_ms(q.ts) + 60000
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY a.ts, a.seq) = 1
