-- Pages and entries a client reads from since to the end of the feed.
WITH r AS (
  SELECT session_id, requested_at, appid, dbname,
         greatest(coalesce(since, 0), 0) AS start_seq, CAST(coalesce(page_limit, 100) AS INTEGER) AS page_limit
  FROM feed_requests WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), n AS (SELECT appid, dbname, count(*) AS last_seq FROM revstore GROUP BY ALL),
e AS (
  SELECT r.*, CASE WHEN page_limit > 0 THEN greatest(coalesce(n.last_seq, 0) - start_seq, 0) ELSE 0 END AS entries
  FROM r LEFT JOIN n USING (appid, dbname)
)
SELECT session_id, requested_at, appid, dbname, CAST(start_seq AS BIGINT) AS start_seq, page_limit,
       CAST(CASE WHEN page_limit > 0 THEN ceil(entries / page_limit) ELSE 0 END AS BIGINT) AS pages,
       CAST(entries AS BIGINT) AS entries, CAST(start_seq + entries AS BIGINT) AS end_seq
FROM e
