WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
  SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
  FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
  SELECT doc_id, width, unnest([{'first': i, 'passage': words[i:i + width - 1]}
                                FOR i IN range(1, len(words) - width + 2)], max_depth := 2)
  FROM texts, (SELECT DISTINCT len(passage) AS width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM (SELECT doc_id, item_id, first + unnest(range(width)) AS word FROM runs JOIN windows USING (passage))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
