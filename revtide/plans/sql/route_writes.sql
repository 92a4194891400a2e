-- Create, update or delete label of every valid pushed document.
WITH p AS (
  SELECT b.*, json_valid(doc) AND json_type(doc) = 'OBJECT' AS is_object FROM bulk_docs b
), q AS (
  SELECT p.*,
         CASE WHEN is_object AND json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS id,
         CASE WHEN is_object AND json_type(doc, '$._rev') = 'VARCHAR' THEN json_extract_string(doc, '$._rev') END AS rev,
         coalesce(is_object AND json_type(doc, '$._deleted') = 'BOOLEAN'
                  AND CAST(json_extract(doc, '$._deleted') AS BOOLEAN), false) AS deleted
  FROM p
)
SELECT appid, dbname, session_id, request_no, pos, id, rev,
       CASE WHEN deleted THEN 'delete' WHEN starts_with(rev, '1-') THEN 'create' ELSE 'update' END AS route
FROM q
WHERE is_object AND id IS NOT NULL AND NOT starts_with(id, '_local/') AND rev IS NOT NULL
  AND regexp_full_match(split_part(rev, '-', 1), '[0-9]+') AND TRY_CAST(split_part(rev, '-', 1) AS BIGINT) IS NOT NULL
