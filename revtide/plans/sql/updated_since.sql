-- Application rows changed after their namespace's latest checkpoint.
WITH cur AS (
  SELECT appid, dbname, arg_max(checkpoint_ts, seq) AS cursor FROM checkpoints GROUP BY ALL
)
SELECT a.appid, a.dbname, a.collection, a.id, a.last_update, a.doc, c.cursor
FROM app_rows a LEFT JOIN cur c USING (appid, dbname)
WHERE c.cursor IS NULL OR a.last_update > c.cursor
