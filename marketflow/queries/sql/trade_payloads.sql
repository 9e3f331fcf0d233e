-- The leading object is cut out by a pattern that allows one level of nested objects. DuckDB's
-- parser lets trailing commas and bare NaN or Infinity through, so those are ruled out separately.
WITH objects AS (
    SELECT seq, ts,
           regexp_extract(
               try(decode(payload)),
               '^[ \t\r\n]*\{(?:"(?:[^"\\]|\\.)*"|\{[^{}]*\}|[^"{}])*\}'
           ) AS object
    FROM (SELECT DISTINCT seq, ts, payload FROM trade_log)
), parsed AS (
    SELECT seq, ts,
           CASE WHEN json_valid(object) AND NOT regexp_matches(
                    regexp_replace(object, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN object END AS object
    FROM objects
), fields AS (
    SELECT seq, ts, list_reverse(json_keys(object)) AS names,
           list_reverse(json_extract(object, '$.*')) AS contents,
           contents[list_position(names, 'symbol')] AS symbol_json,
           coalesce(contents[list_position(names, 'volume')] ->> '$', '0') AS volume_text,
           coalesce(contents[list_position(names, 'price')] ->> '$', '0') AS price_text
    FROM parsed
), typed AS (
    SELECT seq, ts,
           if(json_type(symbol_json) = 'VARCHAR', symbol_json ->> '$', NULL) AS code,
           try_cast(trunc(try_cast(volume_text AS DOUBLE)) AS INT) AS volume,
           try_cast(price_text AS DOUBLE) AS price,
           list_has_all(['symbol', 'volume', 'price'], names)
           AND regexp_full_match(volume_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND regexp_full_match(price_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
           AND volume IS NOT NULL AS well_formed
    FROM fields
)
SELECT * FROM typed
