-- The log after appending offered revisions it lacks.
WITH o AS (
  SELECT DISTINCT appid, dbname, id, unnest(revs) AS rev FROM revs_diff_requests WHERE id IS NOT NULL
), n AS (
  SELECT * FROM o WHERE rev IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM revstore r WHERE r.appid = o.appid AND r.dbname = o.dbname AND r.id = o.id AND r.rev = o.rev)
)
SELECT appid, dbname, id, rev, global_seq, last_update FROM revstore
UNION ALL
SELECT appid, dbname, id, rev,
       (SELECT max(global_seq) FROM revstore) + row_number() OVER (ORDER BY appid, dbname, id, rev) AS global_seq,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS last_update
FROM n
