-- uses: request_reply_match
SELECT q.seq, q.correlation_id, status, reply_seq, body
FROM request_reply_match q
LEFT JOIN replies a ON a.topic = reply_topic AND a.seq = reply_seq
