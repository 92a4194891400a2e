-- Documents whose head row is not their winner row.
WITH g AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM revstore
), s AS (
  SELECT appid, dbname, id,
         arg_max(rev, (global_seq, rev)) AS head_rev,
         arg_max_null(generation, (global_seq, rev)) AS head_generation,
         max(global_seq) AS head_seq,
         count(*) AS revisions
  FROM g GROUP BY appid, dbname, id
), w AS (
  SELECT appid, dbname, id,
         arg_max(rev, (generation, rev)) AS winner_rev,
         max(generation) AS winner_generation,
         arg_max(global_seq, (generation, rev)) AS winner_seq
  FROM g WHERE generation IS NOT NULL GROUP BY appid, dbname, id
)
SELECT s.appid, s.dbname, s.id, head_rev, head_generation, winner_rev, winner_generation, revisions
FROM s JOIN w USING (appid, dbname, id)
WHERE NOT (winner_seq = head_seq AND winner_rev = head_rev)
