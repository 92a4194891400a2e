-- Every log row of the namespace with the most rows.
WITH top AS (
  SELECT appid, dbname FROM revstore GROUP BY appid, dbname
  ORDER BY count(*) DESC, appid, dbname LIMIT 1
)
SELECT r.appid, r.dbname, r.id, r.rev, r.global_seq, r.last_update
FROM revstore r JOIN top USING (appid, dbname)
