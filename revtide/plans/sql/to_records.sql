-- Pushed documents as application records.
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
SELECT appid, dbname, session_id, request_no, pos, id, rev, deleted,
       json_merge_patch(doc, '{"_id": null, "_rev": null, "_deleted": null}') AS record
FROM q WHERE is_object AND id IS NOT NULL
