-- Checkpoints after recording every registered namespace's feed end.
WITH ends AS (
  SELECT r.appid, r.dbname, CAST(coalesce(n.c, 0) AS BIGINT) AS seq
  FROM (SELECT DISTINCT appid, dbname FROM app_dbs) r
  LEFT JOIN (SELECT appid, dbname, count(*) AS c FROM revstore GROUP BY ALL) n USING (appid, dbname)
)
SELECT appid, dbname, seq, checkpoint_ts FROM checkpoints
UNION ALL
SELECT e.appid, e.dbname, e.seq, TIMESTAMPTZ '2025-04-01 00:00:00+00' FROM ends e
WHERE NOT EXISTS (SELECT 1 FROM checkpoints c WHERE c.appid = e.appid AND c.dbname = e.dbname AND c.seq = e.seq)
