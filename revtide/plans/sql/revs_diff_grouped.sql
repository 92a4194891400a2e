-- Sorted missing revisions per offered document, empty when none.
WITH req AS (
  SELECT * FROM revs_diff_requests
  WHERE id IS NOT NULL AND (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), o AS (
  SELECT DISTINCT session_id, appid, dbname, id, unnest(revs) AS rev FROM req
), m AS (
  SELECT * FROM o WHERE rev IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM revstore r WHERE r.appid = o.appid AND r.dbname = o.dbname AND r.id = o.id AND r.rev = o.rev)
), g AS (
  SELECT session_id, appid, dbname, id, list_sort(list(DISTINCT rev)) AS missing FROM m GROUP BY ALL
)
SELECT k.session_id, k.appid, k.dbname, k.id, coalesce(g.missing, CAST([] AS VARCHAR[])) AS missing
FROM (SELECT DISTINCT session_id, appid, dbname, id FROM req) k LEFT JOIN g USING (session_id, appid, dbname, id)
