-- One document per message: the one with the smallest doc_id.
SELECT doc_id, "Hashtag", word, "timestamp", polarity, subjectivity
FROM (
  SELECT *, row_number() OVER (PARTITION BY "Hashtag", word, "timestamp" ORDER BY doc_id) AS rn
  FROM index_docs
)
WHERE rn = 1
