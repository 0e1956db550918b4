-- Messages logged more than an hour after their strictly parsed payload time.
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM message_log
),
decoded AS (
  SELECT topic, "partition", "offset", key, "timestamp" AS log_time,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS doc
  FROM pos
),
parsed AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(doc ->> '$.timestamp', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
         THEN TRY_CAST(replace(doc ->> '$.timestamp', 'Z', '+00:00') AS TIMESTAMPTZ) END AS event_time
  FROM decoded
)
SELECT topic, "partition", "offset", decode(key) AS "Hashtag",
       event_time AT TIME ZONE 'UTC' AS event_time, log_time AT TIME ZONE 'UTC' AS log_time,
       (epoch_us(log_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM parsed
WHERE (epoch_us(log_time) - epoch_us(event_time)) / 1e6 > 3600
