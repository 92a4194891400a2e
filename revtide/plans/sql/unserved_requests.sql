-- Requested pairs that cannot be served.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max(last_update, (global_seq, rev)) AS head_last_update
  FROM revstore GROUP BY appid, dbname, id
),
pairs AS (SELECT DISTINCT session_id, appid, dbname, id, rev FROM bulk_get_requests),
rows AS (SELECT DISTINCT appid, dbname, id FROM app_rows)
SELECT p.session_id, p.appid, p.dbname, p.id, p.rev
FROM pairs p LEFT JOIN heads h USING (appid, dbname, id) LEFT JOIN rows r USING (appid, dbname, id)
WHERE NOT (p.rev IS NOT DISTINCT FROM h.head_rev AND r.id IS NOT NULL)
