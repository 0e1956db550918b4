-- Lexicon rows breaking a rule, with the first broken rule.
WITH c AS (
  SELECT term, kind,
    CASE
      WHEN kind NOT IN ('opinion', 'intensifier', 'negator') THEN 'bad_kind'
      WHEN NOT coalesce(regexp_full_match(term, '[a-z]+(''[a-z]+)?'), false) THEN 'bad_term'
      WHEN (kind = 'opinion' AND (polarity IS NULL OR subjectivity IS NULL))
        OR (kind = 'intensifier' AND intensity IS NULL) THEN 'missing_weight'
      WHEN coalesce(polarity NOT BETWEEN -100 AND 100, false) OR coalesce(subjectivity NOT BETWEEN 0 AND 100, false)
        OR coalesce(intensity <= 0, false) THEN 'out_of_range'
      WHEN (kind = 'opinion' AND intensity IS NOT NULL)
        OR (kind = 'intensifier' AND (polarity IS NOT NULL OR subjectivity IS NOT NULL))
        OR (kind = 'negator' AND (polarity IS NOT NULL OR subjectivity IS NOT NULL OR intensity IS NOT NULL)) THEN 'extra_weight'
    END AS problem
  FROM lexicon
)
SELECT term, kind, problem FROM c WHERE problem IS NOT NULL
