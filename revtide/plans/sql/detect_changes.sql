-- Every application row labelled against its head.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max(last_update, (global_seq, rev)) AS head_last_update
  FROM revstore GROUP BY appid, dbname, id
)
SELECT a.appid, a.dbname, a.id, a.last_update, h.head_rev, h.head_last_update,
       CASE WHEN h.head_rev IS NULL THEN 'new'
            WHEN a.last_update IS NOT DISTINCT FROM h.head_last_update THEN 'unchanged'
            ELSE 'changed' END AS status
FROM app_rows a LEFT JOIN heads h USING (appid, dbname, id)
