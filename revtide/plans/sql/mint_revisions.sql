-- Next revision of every document with a new or changed application row.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max(last_update, (global_seq, rev)) AS head_last_update
  FROM revstore GROUP BY ALL
), c AS (
  SELECT a.appid, a.dbname, a.id, h.head_rev AS parent_rev, a.last_update,
         CAST(CASE WHEN h.head_rev IS NULL THEN 1
                   ELSE coalesce(CASE WHEN regexp_full_match(split_part(h.head_rev, '-', 1), '[0-9]+')
                                      THEN TRY_CAST(split_part(h.head_rev, '-', 1) AS BIGINT) END, 0) + 1 END AS BIGINT) AS generation
  FROM app_rows a LEFT JOIN heads h USING (appid, dbname, id)
  WHERE h.head_rev IS NULL OR a.last_update IS DISTINCT FROM h.head_last_update
), k AS (
  SELECT appid, dbname, id, any_value(parent_rev) AS parent_rev, any_value(generation) AS generation,
         max(epoch_us(last_update)) AS t
  FROM c GROUP BY ALL
)
SELECT appid, dbname, id, parent_rev, generation,
       CAST(generation AS VARCHAR) || '-' || md5(concat_ws('|', appid, dbname, id, coalesce(parent_rev, ''),
                                                 coalesce(CAST(t AS VARCHAR), ''))) AS rev
FROM k
