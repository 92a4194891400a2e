-- Application table after the last replicated write of every document.
WITH b AS (
  SELECT DISTINCT appid, dbname, session_id, request_no, pos, new_edits, received_at, doc FROM bulk_docs WHERE NOT new_edits
), p AS (
  SELECT b.*, json_valid(doc) AND json_type(doc) = 'OBJECT' AS is_object FROM b
), q AS (
  SELECT p.*,
         CASE WHEN is_object AND json_type(doc, '$._id') = 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS id,
         CASE WHEN is_object AND json_type(doc, '$._rev') = 'VARCHAR' THEN json_extract_string(doc, '$._rev') END AS rev,
         coalesce(is_object AND json_type(doc, '$._deleted') = 'BOOLEAN'
                  AND CAST(json_extract(doc, '$._deleted') AS BOOLEAN), false) AS deleted
  FROM p
), v AS (
  SELECT * FROM q WHERE is_object AND id IS NOT NULL AND NOT starts_with(id, '_local/') AND rev IS NOT NULL
    AND regexp_full_match(split_part(rev, '-', 1), '[0-9]+') AND TRY_CAST(split_part(rev, '-', 1) AS BIGINT) IS NOT NULL
), last AS (
  SELECT appid, dbname, id,
         arg_max(received_at, (received_at, session_id, request_no, pos)) AS received_at,
         arg_max(deleted, (received_at, session_id, request_no, pos)) AS deleted,
         arg_max(doc, (received_at, session_id, request_no, pos)) AS doc
  FROM v GROUP BY ALL
), prior AS (
  SELECT appid, dbname, id, arg_max_null(collection, (last_update IS NOT NULL, last_update, collection)) AS collection
  FROM app_rows GROUP BY ALL
)
SELECT a.appid, a.dbname, a.collection, a.id, a.last_update, a.doc
FROM app_rows a ANTI JOIN last USING (appid, dbname, id)
UNION ALL
SELECT l.appid, l.dbname, coalesce(pr.collection, split_part(l.id, '/', 1)) AS collection, l.id,
       l.received_at AS last_update,
       coalesce((SELECT json_group_object(k, json_extract(l.doc, '$."' || k || '"'))
                 FROM unnest(json_keys(l.doc)) AS t(k) WHERE NOT starts_with(k, '_')), '{}') AS doc
FROM last l LEFT JOIN prior pr USING (appid, dbname, id)
WHERE NOT l.deleted
