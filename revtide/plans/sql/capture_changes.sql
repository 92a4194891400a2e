-- New revisions of one capture round over every polled row of a registered namespace.
WITH p AS (
  SELECT u.*, json_valid(u.record) AND json_type(u.record) = 'OBJECT' AS is_object
  FROM app_updates u
), q AS (
  SELECT p.*,
         CASE WHEN is_object THEN json_type(record, '$.id') END AS id_t,
         CASE WHEN is_object THEN json_type(record, '$.last_update') END AS lu_t,
         CASE WHEN is_object THEN json_extract_string(record, '$.last_update') END AS lu_s
  FROM p
), v AS (
  SELECT q.*,
         CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(record, '$.id') END AS id,
         CASE WHEN lu_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(make_timestamp(CAST(round(TRY_CAST(lu_s AS DECIMAL(38, 6)) * 1000000) AS BIGINT)) AS TIMESTAMPTZ)
              WHEN lu_t = 'VARCHAR'
               AND regexp_full_match(lu_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(lu_s AS TIMESTAMPTZ) END AS last_update
  FROM q
), valid AS (
  SELECT * FROM v WHERE id IS NOT NULL AND last_update IS NOT NULL
), scope AS (
  SELECT * FROM valid WHERE (appid, dbname) IN (SELECT (appid, dbname) FROM app_dbs)
), heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max(last_update, (global_seq, rev)) AS head_last_update
  FROM revstore GROUP BY ALL
), latest AS (
  SELECT appid, dbname, id, max(last_update) AS last_update FROM scope GROUP BY ALL
), c AS (
  SELECT l.*, h.head_rev,
         CASE WHEN h.head_rev IS NULL THEN 'new' ELSE 'changed' END AS change,
         CAST(CASE WHEN h.head_rev IS NULL THEN 1 ELSE coalesce(CASE WHEN regexp_full_match(split_part(h.head_rev, '-', 1), '[0-9]+') THEN TRY_CAST(split_part(h.head_rev, '-', 1) AS BIGINT) END, 0) + 1 END AS BIGINT) AS generation
  FROM latest l LEFT JOIN heads h USING (appid, dbname, id)
  WHERE h.head_rev IS NULL OR l.last_update <> h.head_last_update
), n AS (SELECT appid, dbname, count(*) AS last_seq FROM revstore GROUP BY ALL)
SELECT c.appid, c.dbname, c.id, c.change, c.generation,
       CAST(c.generation AS VARCHAR) || '-' || md5(concat_ws('|', c.appid, c.dbname, c.id, coalesce(c.head_rev, ''),
                                                   CAST(epoch_us(c.last_update) AS VARCHAR))) AS rev,
       c.last_update,
       CAST(coalesce(n.last_seq, 0) + row_number() OVER (PARTITION BY c.appid, c.dbname ORDER BY c.last_update, c.id) AS BIGINT) AS seq
FROM c LEFT JOIN n USING (appid, dbname)
