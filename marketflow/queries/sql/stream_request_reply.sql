-- uses: submission_receiver_job
SELECT q.seq, q.correlation_id, if(a.seq IS NULL, 'timed_out', 'replied') AS status,
       a.seq AS reply_seq, body
FROM requests q
LEFT JOIN (SELECT r.*, ts FROM submission_receiver_job r JOIN requests USING (seq)) a
  ON a.correlation_id = q.correlation_id AND a.reply_topic = q.reply_topic
 AND epoch_ms(a.ts) BETWEEN epoch_ms(q.ts) AND epoch_ms(q.ts) + 60000
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY a.ts, a.seq) = 1
