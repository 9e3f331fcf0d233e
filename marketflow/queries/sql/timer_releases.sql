-- Each trade is linked to the trade that would release its timer and to its member's next trade
-- after that. The timers really started lie on the path from the member's first trade, which is
-- marked in strides that double.
-- uses: feed_levels
WITH RECURSIVE clocked AS (
    SELECT *, max(epoch_ms(ts)) OVER (PARTITION BY feed, index_name ORDER BY seq) AS clock
    FROM feed_levels
), timers AS (
    SELECT t.feed, t.index_name, t.symbol, t.seq, limit_seconds,
           if(due.seq < t.seq, t.seq, due.seq) AS release_seq
    FROM (SELECT *, unnest([10, 3600]) AS limit_seconds FROM clocked) t
    ASOF LEFT JOIN (SELECT feed, index_name, clock, min(seq) AS seq FROM clocked GROUP BY ALL) due
      ON due.feed = t.feed AND due.index_name = t.index_name
     AND due.clock >= epoch_ms(t.ts) + 1000 * limit_seconds
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id,
           seq = min(seq) OVER (PARTITION BY feed, symbol) AS is_first
    FROM timers
), paths AS (
    SELECT t.id, later.id AS jump, t.is_first AS started
    FROM numbered t
    ASOF LEFT JOIN numbered later
      ON later.feed = t.feed AND later.index_name = t.index_name AND later.symbol = t.symbol
     AND later.limit_seconds = t.limit_seconds AND later.seq > t.release_seq
    UNION ALL
    SELECT p.id, onward.jump, p.started OR reached.id IS NOT NULL
    FROM paths p
    LEFT JOIN paths onward ON onward.id = p.jump
    LEFT JOIN (SELECT jump AS id FROM paths WHERE started) reached ON reached.id = p.id
    WHERE EXISTS (FROM paths WHERE started AND jump IS NOT NULL)
)
SELECT t.feed, limit_seconds, t.index_name, l.seq, t.symbol AS released_symbol, index_level
FROM numbered t
JOIN feed_levels l ON l.feed = t.feed AND l.index_name = t.index_name AND l.seq = release_seq
WHERE id IN (SELECT id FROM paths WHERE started)
