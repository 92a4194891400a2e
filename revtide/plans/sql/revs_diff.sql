-- Offered revisions the namespace's log lacks.
WITH o AS (
  SELECT DISTINCT session_id, appid, dbname, id, unnest(revs) AS rev
  FROM revs_diff_requests
  WHERE id IS NOT NULL AND (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
)
SELECT o.session_id, o.appid, o.dbname, o.id, o.rev FROM o
WHERE o.rev IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM revstore r WHERE r.appid = o.appid AND r.dbname = o.dbname AND r.id = o.id AND r.rev = o.rev)
