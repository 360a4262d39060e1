"""DuckDB statements of what corpus jobs return, for comparison."""

EQUAL_DOCUMENTS = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
  first(doc_id ORDER BY length(text) DESC, doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
  count(*) OVER (PARTITION BY text_sha256) AS group_size,
  doc_id = first(doc_id ORDER BY length(text) DESC, doc_id) OVER (PARTITION BY text_sha256) AS kept,
  text_sha256
FROM texts
"""
