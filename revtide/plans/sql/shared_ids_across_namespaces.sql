-- Ids logged under more than one namespace.
SELECT id, count(DISTINCT (appid, dbname)) AS namespaces, count(*) AS revisions
FROM revstore GROUP BY id HAVING count(DISTINCT (appid, dbname)) >= 2
