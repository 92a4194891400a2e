-- Entries 101 to 200 of every registered namespace's feed.
WITH f AS (
  SELECT appid, dbname, id, rev,
         CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq
  FROM revstore
), reg AS (SELECT DISTINCT appid, dbname FROM app_dbs),
p AS (
  SELECT reg.appid, reg.dbname, f.seq, f.id, f.rev
  FROM reg LEFT JOIN f ON f.appid = reg.appid AND f.dbname = reg.dbname AND f.seq BETWEEN 101 AND 200
)
SELECT appid, dbname, seq, id, rev, CAST(coalesce(max(seq) OVER (PARTITION BY appid, dbname), 100) AS BIGINT) AS last_seq
FROM p
