-- Application rows for the requested keys.
SELECT a.appid, a.dbname, a.collection, a.id, a.last_update, a.doc
FROM app_rows a
WHERE (a.appid, a.dbname, a.id) IN (SELECT (appid, dbname, key) FROM all_docs_requests)
