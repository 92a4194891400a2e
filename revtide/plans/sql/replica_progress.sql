-- How far each replica's saved checkpoint lags the feed end.
WITH g AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM localdocs
), c AS (
  SELECT appid, dbname, id,
         arg_max(rev, (coalesce(generation, -1), generation IS NOT NULL, rev, doc)) AS rev,
         arg_max(doc, (coalesce(generation, -1), generation IS NOT NULL, rev, doc)) AS doc,
         count(*) AS versions
  FROM g GROUP BY ALL
), n AS (SELECT appid, dbname, count(*) AS last_seq FROM revstore GROUP BY ALL),
s AS (
  SELECT c.*, CASE WHEN json_type(doc, '$.last_seq') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract_string(doc, '$.last_seq') AS BIGINT) END AS saved_seq,
         CAST(coalesce(n.last_seq, 0) AS BIGINT) AS last_seq
  FROM c LEFT JOIN n USING (appid, dbname)
)
SELECT appid, dbname, id, rev, saved_seq, last_seq, last_seq - saved_seq AS behind, versions FROM s
