-- Every logged document with a body, under its head revision and feed position.
WITH f AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq
  FROM revstore WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), h AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS rev, arg_max(seq, (global_seq, rev)) AS seq
  FROM f GROUP BY ALL
), best AS (
  SELECT appid, dbname, id, arg_max_null(doc, (last_update IS NOT NULL, last_update, doc)) AS doc
  FROM app_rows GROUP BY ALL
)
SELECT h.appid, h.dbname, h.id, h.rev, h.seq,
       json_merge_patch(coalesce(b.doc, '{}'), json_object('_id', h.id, '_rev', h.rev)) AS doc
FROM h JOIN best b USING (appid, dbname, id)
