-- Decoded text with links, mentions, '#', 'RT' and ':' deleted in that order.
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM message_log
),
decoded AS (
  SELECT topic, "partition", "offset",
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
         THEN decode(value) END AS doc
  FROM pos
),
texts AS (
  SELECT topic, "partition", "offset",
    CASE json_type(doc, '$.text')
      WHEN 'VARCHAR' THEN doc ->> '$.text'
      WHEN 'NULL' THEN NULL
      ELSE json_extract(doc, '$.text')::VARCHAR
    END AS text
  FROM decoded
)
SELECT topic, "partition", "offset",
  replace(replace(replace(
    regexp_replace(regexp_replace(text, 'http[^ \t\n\x0B\f\r]+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'),
    '#', ''), 'RT', ''), ':', '') AS word
FROM texts
WHERE text IS NOT NULL AND text <> ''
