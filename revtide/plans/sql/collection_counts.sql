-- Rows, documents and dirty rows per collection.
SELECT appid, dbname, collection, count(*) AS rows, count(DISTINCT id) AS documents,
       count(*) - count(DISTINCT id) AS repeated_ids,
       CAST(sum(CASE WHEN last_update IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_last_update,
       CAST(sum(CASE WHEN doc IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_doc,
       max(last_update) AS newest
FROM app_rows GROUP BY ALL
