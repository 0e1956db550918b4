-- Messages indexed more than once, with their document ids.
SELECT "Hashtag", word, "timestamp", count(*) AS docs, list_sort(list(doc_id)) AS doc_ids,
       count(DISTINCT [polarity, subjectivity]) = 1 AS scores_agree
FROM index_docs
GROUP BY "Hashtag", word, "timestamp"
HAVING count(*) >= 2
