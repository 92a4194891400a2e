-- Revisions, documents and first-seen documents per namespace and UTC day.
WITH d AS (
  SELECT appid, dbname, CAST(timezone('UTC', last_update) AS DATE) AS day,
         count(*) AS revisions, count(DISTINCT id) AS documents
  FROM revstore GROUP BY ALL
), f AS (
  SELECT appid, dbname, CAST(timezone('UTC', arg_min(last_update, global_seq)) AS DATE) AS day, id
  FROM revstore GROUP BY appid, dbname, id
), fc AS (
  SELECT appid, dbname, day, count(*) AS first_seen FROM f GROUP BY ALL
)
SELECT d.appid, d.dbname, d.day, d.revisions, d.documents, CAST(coalesce(fc.first_seen, 0) AS BIGINT) AS first_seen
FROM d LEFT JOIN fc USING (appid, dbname, day)
