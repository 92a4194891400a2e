-- Application rows as documents with _id and the head _rev.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev FROM revstore GROUP BY ALL
), m AS (
  SELECT a.appid, a.dbname, a.id, h.head_rev AS rev, a.doc FROM app_rows a LEFT JOIN heads h USING (appid, dbname, id)
  WHERE a.doc IS NOT NULL
)
SELECT appid, dbname, id, rev,
       CASE WHEN rev IS NULL THEN json_merge_patch(doc, json_object('_id', id, '_rev', NULL), json_object('_id', id))
            ELSE json_merge_patch(doc, json_object('_id', id, '_rev', rev)) END AS document
FROM m
