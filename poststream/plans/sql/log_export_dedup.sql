-- One row per log position; repeated rows are identical copies.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM message_log
