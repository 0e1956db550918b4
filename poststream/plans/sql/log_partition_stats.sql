-- Per partition over distinct positions: size, ranges and key spread.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM message_log),
k AS (SELECT topic, "partition", key, count(*) AS n FROM p WHERE key IS NOT NULL GROUP BY ALL),
ks AS (SELECT topic, "partition", count(*) AS dk, max(n) AS mx FROM k GROUP BY ALL)
SELECT p.topic, p."partition",
       count(*) AS messages,
       min(p."offset") AS min_offset, max(p."offset") AS max_offset,
       min(p."timestamp") AT TIME ZONE 'UTC' AS first_time, max(p."timestamp") AT TIME ZONE 'UTC' AS last_time,
       coalesce(any_value(ks.dk), 0) AS distinct_keys,
       count(*) FILTER (WHERE p.key IS NULL) AS null_keys,
       coalesce(any_value(ks.mx), 0) / count(*) AS top_key_share
FROM p LEFT JOIN ks ON ks.topic = p.topic AND ks."partition" = p."partition"
GROUP BY p.topic, p."partition"
