-- Each record of the reply log once.
SELECT DISTINCT topic, seq, ts, decode(payload) AS body,
       decode([h FOR h IN headers IF h.header_key = 'CorrelationID'][1].header_value)
           AS correlation_id
FROM reply_log
