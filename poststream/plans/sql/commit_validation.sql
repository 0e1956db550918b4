-- Commit rows breaking a rule, with the first broken rule.
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM message_log GROUP BY ALL),
checked AS (
  SELECT c.group_id, c.batch_id, c.topic, c."partition", c.committed_offset, c.committed_at,
    CASE
      WHEN c.committed_offset < 0 THEN 'negative'
      WHEN e.end_offset IS NULL OR c.committed_offset > e.end_offset THEN 'beyond_end'
      WHEN c.committed_offset < (
        SELECT max(c2.committed_offset) FROM offset_commits c2
        WHERE c2.group_id = c.group_id AND c2.topic = c.topic AND c2."partition" = c."partition"
          AND c2.batch_id < c.batch_id AND c2.committed_offset >= 0) THEN 'backwards'
      WHEN EXISTS (
        SELECT 1 FROM offset_commits c3
        WHERE c3.group_id = c.group_id AND c3.batch_id = c.batch_id AND c3.topic = c.topic
          AND c3."partition" = c."partition" AND c3.committed_offset <> c.committed_offset) THEN 'replay_mismatch'
    END AS problem
  FROM offset_commits c LEFT JOIN e ON e.topic = c.topic AND e."partition" = c."partition"
)
SELECT group_id, batch_id, topic, "partition", committed_offset,
       committed_at AT TIME ZONE 'UTC' AS committed_at, problem
FROM checked WHERE problem IS NOT NULL
