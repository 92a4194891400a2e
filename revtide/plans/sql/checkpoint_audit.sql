-- Checkpoints past the feed end and checkpoint times that run backwards.
WITH n AS (SELECT appid, dbname, count(*) AS last_seq FROM revstore GROUP BY ALL),
c AS (
  SELECT *, max(checkpoint_ts) OVER (PARTITION BY appid, dbname ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM checkpoints
),
per AS (
  SELECT c.appid, c.dbname, count(*) AS checkpoints, max(seq) AS max_seq,
         sum(CASE WHEN seq > coalesce(n.last_seq, 0) THEN 1 ELSE 0 END) AS beyond_end,
         sum(CASE WHEN checkpoint_ts < earlier THEN 1 ELSE 0 END) AS backwards
  FROM c LEFT JOIN n USING (appid, dbname) GROUP BY c.appid, c.dbname
),
names AS (SELECT appid, dbname FROM checkpoints UNION SELECT appid, dbname FROM app_dbs)
SELECT names.appid, names.dbname,
       CAST(coalesce(per.checkpoints, 0) AS BIGINT) AS checkpoints, per.max_seq,
       CAST(coalesce(n.last_seq, 0) AS BIGINT) AS last_seq,
       CAST(coalesce(per.beyond_end, 0) AS BIGINT) AS beyond_end,
       CAST(coalesce(per.backwards, 0) AS BIGINT) AS backwards,
       EXISTS (SELECT 1 FROM app_dbs a WHERE a.appid = names.appid AND a.dbname = names.dbname) AS registered
FROM names LEFT JOIN per USING (appid, dbname) LEFT JOIN n USING (appid, dbname)
