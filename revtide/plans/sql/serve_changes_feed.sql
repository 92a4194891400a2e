-- Feed entries after since, up to the page limit, for every request of a registered namespace.
WITH r AS (
  SELECT session_id, requested_at, appid, dbname,
         CAST(greatest(coalesce(since, 0), 0) AS BIGINT) AS since, CAST(coalesce(page_limit, 100) AS INTEGER) AS page_limit
  FROM feed_requests WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), f AS (
  SELECT appid, dbname, id, rev,
         CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq
  FROM revstore
), e AS (
  SELECT r.*, f.seq, f.id, f.rev
  FROM r LEFT JOIN f ON f.appid = r.appid AND f.dbname = r.dbname
                    AND f.seq > r.since AND f.seq <= r.since + r.page_limit
)
SELECT session_id, requested_at, appid, dbname, since, page_limit, seq, id, rev,
       coalesce(max(seq) OVER (PARTITION BY session_id, requested_at, appid, dbname, since, page_limit), since) AS last_seq
FROM e
