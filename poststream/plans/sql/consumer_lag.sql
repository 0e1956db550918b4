-- Every consumer group against every log partition, committed or not.
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi FROM pos GROUP BY ALL),
g AS (SELECT DISTINCT group_id FROM offset_commits),
c AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, batch_id) AS co
  FROM offset_commits WHERE committed_offset >= 0 GROUP BY ALL
),
r AS (
  SELECT g.group_id, b.topic, b."partition", coalesce(c.co, b.lo) AS resume_offset, b.hi + 1 AS end_offset
  FROM g CROSS JOIN b
  LEFT JOIN c ON c.group_id = g.group_id AND c.topic = b.topic AND c."partition" = b."partition"
)
SELECT r.group_id, r.topic, r."partition", r.resume_offset, r.end_offset,
       (SELECT count(*) FROM pos
        WHERE pos.topic = r.topic AND pos."partition" = r."partition" AND pos."offset" >= r.resume_offset) AS pending
FROM r
