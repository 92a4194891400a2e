WITH numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq) AS seq,
    CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+') THEN try_cast(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM revstore
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY appid, dbname, id ORDER BY global_seq DESC) AS from_head,
    row_number() OVER (PARTITION BY appid, dbname, id ORDER BY generation DESC NULLS LAST, rev DESC) AS from_winner
  FROM numbered
)
SELECT appid, dbname, id, rev, global_seq, last_update, seq
FROM ranked
WHERE from_head = 1 OR (from_winner = 1 AND generation IS NOT NULL)
