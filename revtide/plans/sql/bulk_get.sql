-- One answer per distinct requested pair of a registered namespace.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev FROM revstore GROUP BY ALL
),
pairs AS (
  SELECT DISTINCT session_id, appid, dbname, id, rev FROM bulk_get_requests
  WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), best AS (
  SELECT appid, dbname, id, arg_max_null(doc, (last_update IS NOT NULL, last_update, doc)) AS doc, true AS has_row
  FROM app_rows GROUP BY ALL
), s AS (
  SELECT p.*, b.doc, CASE WHEN h.head_rev IS NULL THEN 'unknown_id' WHEN p.rev <> h.head_rev THEN 'not_head'
                          WHEN b.has_row IS NULL THEN 'no_body' END AS reason
  FROM pairs p LEFT JOIN heads h USING (appid, dbname, id) LEFT JOIN best b USING (appid, dbname, id)
)
SELECT session_id, appid, dbname, id, rev, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL THEN json_merge_patch(coalesce(doc, '{}'), json_object('_id', id, '_rev', rev)) END AS doc
FROM s
