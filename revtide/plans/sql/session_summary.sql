-- What every replication session asked for and pushed.
WITH u AS (
  SELECT session_id, appid, dbname, 1 AS f, 0 AS d, 0 AS o, 0 AS g, 0 AS k, 0 AS p, requested_at AS t FROM feed_requests
  UNION ALL SELECT session_id, appid, dbname, 0, 1, coalesce(len(revs), 0), 0, 0, 0, NULL FROM revs_diff_requests
  UNION ALL SELECT session_id, appid, dbname, 0, 0, 0, 1, 0, 0, NULL FROM bulk_get_requests
  UNION ALL SELECT session_id, appid, dbname, 0, 0, 0, 0, 1, 0, NULL FROM all_docs_requests
  UNION ALL SELECT session_id, appid, dbname, 0, 0, 0, 0, 0, 1, received_at FROM bulk_docs
)
SELECT session_id, appid, dbname,
       CAST(sum(f) AS BIGINT) AS feed_requests, CAST(sum(d) AS BIGINT) AS revs_diff_ids,
       CAST(sum(o) AS BIGINT) AS offered_revs, CAST(sum(g) AS BIGINT) AS bulk_get_pairs,
       CAST(sum(k) AS BIGINT) AS all_docs_keys, CAST(sum(p) AS BIGINT) AS pushed_docs,
       min(t) AS first_at, max(t) AS last_at
FROM u GROUP BY ALL
