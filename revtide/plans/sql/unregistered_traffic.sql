-- Rows per table naming a namespace missing from the registry.
WITH u AS (
  SELECT 'app_updates' AS table_name, appid, dbname FROM app_updates
  UNION ALL SELECT 'revstore', appid, dbname FROM revstore
  UNION ALL SELECT 'checkpoints', appid, dbname FROM checkpoints
  UNION ALL SELECT 'localdocs', appid, dbname FROM localdocs
  UNION ALL SELECT 'app_rows', appid, dbname FROM app_rows
  UNION ALL SELECT 'bulk_docs', appid, dbname FROM bulk_docs
  UNION ALL SELECT 'revs_diff_requests', appid, dbname FROM revs_diff_requests
  UNION ALL SELECT 'bulk_get_requests', appid, dbname FROM bulk_get_requests
  UNION ALL SELECT 'all_docs_requests', appid, dbname FROM all_docs_requests
  UNION ALL SELECT 'feed_requests', appid, dbname FROM feed_requests
)
SELECT table_name, appid, dbname, count(*) AS rows FROM u
WHERE (appid, dbname) NOT IN (SELECT (appid, dbname) FROM app_dbs)
GROUP BY ALL
