-- Requests per route, session and namespace with the registered endpoint.
WITH u AS (
  SELECT 'changes' AS route, session_id, appid, dbname FROM feed_requests
  UNION ALL SELECT 'revs_diff', session_id, appid, dbname FROM revs_diff_requests
  UNION ALL SELECT 'bulk_get', session_id, appid, dbname FROM bulk_get_requests
  UNION ALL SELECT 'all_docs', session_id, appid, dbname FROM all_docs_requests
  UNION ALL SELECT 'bulk_docs', session_id, appid, dbname FROM bulk_docs
), reg AS (SELECT appid, dbname, max(endpoint) AS endpoint FROM app_dbs GROUP BY ALL)
SELECT u.route, u.session_id, u.appid, u.dbname, count(*) AS requests,
       bool_or(reg.appid IS NOT NULL) AS found, max(reg.endpoint) AS endpoint
FROM u LEFT JOIN reg USING (appid, dbname) GROUP BY ALL
