-- Daily label counts per hashtag; the day comes from strictly formatted UTC times.
WITH d AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
              AND TRY_CAST(substr("timestamp", 1, 19) AS TIMESTAMP) IS NOT NULL
         THEN CAST(substr("timestamp", 1, 10) AS DATE) END AS day
  FROM index_docs
)
SELECT "Hashtag", day, count(*) AS docs,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'neutral') AS neutral,
       count(*) FILTER (WHERE polarity = 'negative') AS negative
FROM d
GROUP BY "Hashtag", day
