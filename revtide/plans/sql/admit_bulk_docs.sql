-- Route of every distinct pushed row of a registered namespace.
WITH b AS (
  SELECT DISTINCT appid, dbname, session_id, request_no, pos, new_edits, received_at, doc FROM bulk_docs
), p AS (
  SELECT b.*, json_valid(doc) AND json_type(doc) = 'OBJECT' AS is_object FROM b
), q AS (
  SELECT p.*,
         CASE WHEN is_object AND json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS id,
         CASE WHEN is_object AND json_type(doc, '$._rev') = 'VARCHAR' THEN json_extract_string(doc, '$._rev') END AS rev,
         coalesce(is_object AND json_type(doc, '$._deleted') = 'BOOLEAN'
                  AND CAST(json_extract(doc, '$._deleted') AS BOOLEAN), false) AS deleted
  FROM p
), g AS (
  SELECT q.*, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
                   THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM q
), v AS (
  SELECT *, is_object AND id IS NOT NULL AND NOT starts_with(id, '_local/') AND rev IS NOT NULL
            AND generation IS NOT NULL AS valid
  FROM g
)
SELECT appid, dbname, session_id, request_no, pos, id,
       CASE WHEN id IS NULL THEN 'rejected'
            WHEN new_edits AND starts_with(id, '_local/') THEN 'local'
            WHEN new_edits THEN 'rejected' ELSE 'replicate' END AS route,
       CASE WHEN id IS NULL THEN 'invalid'
            WHEN new_edits AND NOT starts_with(id, '_local/') THEN 'unauthorized' END AS error
FROM v WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
