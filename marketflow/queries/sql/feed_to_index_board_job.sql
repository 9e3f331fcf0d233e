-- uses: stream_index_levels
SELECT index_name, count(*) AS releases, arg_max(index_level, seq) AS index_level
FROM stream_index_levels
GROUP BY index_name
