-- Served and unserved _bulk_get pairs per registered namespace.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev FROM revstore GROUP BY ALL
), pairs AS (
  SELECT DISTINCT session_id, appid, dbname, id, rev FROM bulk_get_requests
  WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), s AS (
  SELECT p.*, CASE WHEN h.head_rev IS NULL THEN 'unknown_id' WHEN p.rev <> h.head_rev THEN 'not_head'
                   WHEN NOT EXISTS (SELECT 1 FROM app_rows a WHERE a.appid = p.appid AND a.dbname = p.dbname AND a.id = p.id) THEN 'no_body'
              END AS reason
  FROM pairs p LEFT JOIN heads h USING (appid, dbname, id)
)
SELECT appid, dbname, count(*) AS pairs,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS served,
       CAST(sum(CASE WHEN reason = 'not_head' THEN 1 ELSE 0 END) AS BIGINT) AS not_head,
       CAST(sum(CASE WHEN reason = 'unknown_id' THEN 1 ELSE 0 END) AS BIGINT) AS unknown_id,
       CAST(sum(CASE WHEN reason = 'no_body' THEN 1 ELSE 0 END) AS BIGINT) AS no_body
FROM s GROUP BY ALL
