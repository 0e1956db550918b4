-- Payload time read strictly as a UTC instant, and the delay until it was logged.
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM message_log
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp" AS log_time,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS doc
  FROM pos
),
ts AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN doc ->> '$.timestamp' END AS payload_time
  FROM decoded
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(payload_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
         THEN TRY_CAST(replace(payload_time, 'Z', '+00:00') AS TIMESTAMPTZ) END AS event_time
  FROM ts
)
SELECT topic, "partition", "offset",
       event_time AT TIME ZONE 'UTC' AS event_time, log_time AT TIME ZONE 'UTC' AS log_time,
       (epoch_us(log_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM parsed
