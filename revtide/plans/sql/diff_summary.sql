-- Offers, known and missing revisions per namespace.
WITH o AS (
  SELECT DISTINCT session_id, appid, dbname, id, unnest(revs) AS rev
  FROM revs_diff_requests
  WHERE id IS NOT NULL AND (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), k AS (
  SELECT o.*, EXISTS (SELECT 1 FROM revstore r WHERE r.appid = o.appid AND r.dbname = o.dbname AND r.id = o.id AND r.rev = o.rev) AS known
  FROM o WHERE rev IS NOT NULL
)
SELECT appid, dbname, count(DISTINCT session_id) AS sessions, count(*) AS offers,
       CAST(sum(CASE WHEN known THEN 0 ELSE 1 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN known THEN 1 ELSE 0 END) AS BIGINT) AS known
FROM k GROUP BY ALL
