-- Head of every document among rows stamped at or before 2025-02-15 UTC.
SELECT appid, dbname, id,
       arg_max(rev, (global_seq, rev)) AS rev,
       max(global_seq) AS global_seq,
       arg_max(last_update, (global_seq, rev)) AS last_update,
       count(*) AS revisions
FROM revstore
WHERE last_update <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
GROUP BY appid, dbname, id
