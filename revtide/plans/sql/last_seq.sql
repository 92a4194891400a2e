-- Feed end of every registered namespace.
SELECT r.appid, r.dbname, CAST(coalesce(n.c, 0) AS BIGINT) AS last_seq
FROM (SELECT DISTINCT appid, dbname FROM app_dbs) r
LEFT JOIN (SELECT appid, dbname, count(*) AS c FROM revstore GROUP BY appid, dbname) n USING (appid, dbname)
