-- Feed length and logged documents of every registered namespace.
SELECT a.appid, a.dbname, a.endpoint,
       CAST(coalesce(n.c, 0) AS BIGINT) AS update_seq, CAST(coalesce(n.d, 0) AS BIGINT) AS doc_count
FROM app_dbs a
LEFT JOIN (SELECT appid, dbname, count(*) AS c, count(DISTINCT id) AS d FROM revstore GROUP BY appid, dbname) n
USING (appid, dbname)
