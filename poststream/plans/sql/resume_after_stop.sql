-- Positions at or above the resume offset of group 'sentiment-index'.
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
b AS (SELECT topic, "partition", min("offset") AS lo FROM pos GROUP BY ALL),
c AS (
  SELECT topic, "partition", arg_max(committed_offset, batch_id) AS co
  FROM offset_commits
  WHERE group_id = 'sentiment-index' AND committed_offset >= 0
  GROUP BY ALL
),
r AS (
  SELECT b.topic, b."partition", coalesce(c.co, b.lo) AS resume
  FROM b LEFT JOIN c ON c.topic = b.topic AND c."partition" = b."partition"
)
SELECT pos.topic, pos."partition", pos."offset"
FROM pos JOIN r ON r.topic = pos.topic AND r."partition" = pos."partition"
WHERE pos."offset" >= r.resume
