-- Documents, distinct messages and mean parsable subjectivity per hashtag.
SELECT "Hashtag", count(*) AS docs, count(DISTINCT (word, "timestamp")) AS distinct_messages,
       avg(CASE WHEN isfinite(TRY_CAST(subjectivity AS DOUBLE)) THEN TRY_CAST(subjectivity AS DOUBLE) END) AS avg_subjectivity
FROM index_docs
GROUP BY "Hashtag"
