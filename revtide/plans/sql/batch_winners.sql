-- Winner of every document in every push batch.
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
), w AS (
  SELECT session_id, request_no, appid, dbname, id,
         arg_max(rev, (generation, rev, pos)) AS rev, max(generation) AS generation,
         arg_max(pos, (generation, rev, pos)) AS pos, count(*) AS candidates,
         max(rev) AS text_max
  FROM v WHERE valid AND NOT new_edits GROUP BY ALL
), sg AS (
  SELECT k.appid, k.dbname, k.id,
         coalesce(max(CASE WHEN regexp_full_match(split_part(r.rev, '-', 1), '[0-9]+')
                   THEN TRY_CAST(split_part(r.rev, '-', 1) AS BIGINT) END), 0) AS stored_generation,
         count(r.rev) AS revisions
  FROM (SELECT DISTINCT appid, dbname, id FROM v WHERE valid AND NOT new_edits) k
  LEFT JOIN revstore r USING (appid, dbname, id) GROUP BY ALL
)
SELECT session_id, request_no, appid, dbname, id, rev, generation, pos, candidates,
       text_max <> rev AS text_order_differs
FROM w
