-- Application rows whose document has no revision.
SELECT a.appid, a.dbname, a.collection, a.id, a.last_update, a.doc
FROM app_rows a ANTI JOIN (SELECT DISTINCT appid, dbname, id FROM revstore) r USING (appid, dbname, id)
