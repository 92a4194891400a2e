-- Dense feed position of every log row within its namespace.
SELECT appid, dbname, id, rev, global_seq, last_update,
       CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq
FROM revstore
