-- uses: request_reply_match
SELECT topic, a.seq, a.correlation_id,
       CASE WHEN a.correlation_id IS NULL THEN 'no_id'
            WHEN count(q.seq) = 0 THEN 'foreign'
            WHEN bool_or(reply_seq = a.seq) THEN 'used'
            WHEN bool_or(epoch_ms(a.ts) - epoch_ms(q.ts) BETWEEN 0 AND 60000) THEN 'duplicate'
            ELSE 'untimely' END AS verdict
FROM replies a
LEFT JOIN request_reply_match q ON q.correlation_id = a.correlation_id AND reply_topic = topic
GROUP BY topic, a.seq, a.correlation_id
