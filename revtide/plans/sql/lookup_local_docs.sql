-- The saved document, or its absence, for every local key that replicas read.
WITH pushed AS (
  SELECT session_id, appid, dbname, json_extract(TRY_CAST(doc AS JSON), '$._id') AS i FROM bulk_docs WHERE new_edits
), keys AS (
  SELECT session_id, appid, dbname, key FROM all_docs_requests
  UNION
  SELECT session_id, appid, dbname, i ->> '$' FROM pushed WHERE json_type(i) = 'VARCHAR'
), g AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM localdocs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY appid, dbname, id ORDER BY generation DESC NULLS LAST, rev DESC, doc DESC) AS n
  FROM g
)
SELECT k.session_id, k.appid, k.dbname, k.key, l.id IS NOT NULL AS found, l.rev,
       CASE WHEN l.id IS NOT NULL THEN json_merge_patch(l.doc, json_object('_id', k.key, '_rev', l.rev)) END AS doc
FROM keys k LEFT JOIN ranked l
  ON l.n = 1 AND l.appid = k.appid AND l.dbname = k.dbname AND '_local/' || l.id = k.key
WHERE starts_with(k.key, '_local/') AND (k.appid, k.dbname) IN (SELECT (appid, dbname) FROM app_dbs)
