-- Nearest checkpoint at or before each feed request's since.
WITH r AS (SELECT *, coalesce(since, 0) AS s FROM feed_requests)
SELECT r.session_id, r.requested_at, r.appid, r.dbname, r.s AS since,
       c.seq AS checkpoint_seq, c.checkpoint_ts
FROM r ASOF LEFT JOIN checkpoints c
  ON r.appid = c.appid AND r.dbname = c.dbname AND r.s >= c.seq
