-- Current body and head revision of every requested key.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev FROM revstore GROUP BY ALL
),
req AS (
  SELECT DISTINCT session_id, appid, dbname, key AS id FROM all_docs_requests
  WHERE key <> '' AND NOT starts_with(key, '_local/') AND (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), best AS (
  SELECT appid, dbname, id, arg_max(last_update, (last_update IS NOT NULL, last_update, doc)) AS last_update,
         arg_max_null(doc, (last_update IS NOT NULL, last_update, doc)) AS doc
  FROM app_rows GROUP BY ALL
), j AS (
  SELECT r.session_id, r.appid, r.dbname, r.id, h.head_rev AS rev, b.last_update, b.doc
  FROM req r JOIN best b USING (appid, dbname, id) LEFT JOIN heads h USING (appid, dbname, id)
)
SELECT session_id, appid, dbname, id, rev, last_update,
       CASE WHEN rev IS NULL THEN json_merge_patch(coalesce(doc, '{}'), json_object('_id', id, '_rev', NULL), json_object('_id', id))
            ELSE json_merge_patch(coalesce(doc, '{}'), json_object('_id', id, '_rev', rev)) END AS doc,
       count(*) OVER (PARTITION BY session_id, appid, dbname) AS total_rows
FROM j
