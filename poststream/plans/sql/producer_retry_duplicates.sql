-- Equal key and value written at several offsets of one partition.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM message_log WHERE value IS NOT NULL)
SELECT topic, "partition", key, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM p
GROUP BY topic, "partition", key, value
HAVING count(*) >= 2
