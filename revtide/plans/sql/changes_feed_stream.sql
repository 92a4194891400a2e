-- Every logged revision with its feed position.
SELECT appid, dbname, id, rev, global_seq,
       CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq
FROM revstore
