-- Requested pairs that are their document's head.
WITH heads AS (
  SELECT appid, dbname, id, arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max(last_update, (global_seq, rev)) AS head_last_update
  FROM revstore GROUP BY appid, dbname, id
)
SELECT DISTINCT b.session_id, b.appid, b.dbname, b.id, b.rev
FROM bulk_get_requests b JOIN heads h ON b.appid = h.appid AND b.dbname = h.dbname AND b.id = h.id AND b.rev = h.head_rev
