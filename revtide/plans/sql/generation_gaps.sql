-- Documents whose well-formed generations skip numbers.
WITH g AS (
  SELECT appid, dbname, id, CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation
  FROM revstore
)
SELECT appid, dbname, id, max(generation) AS max_generation,
       count(DISTINCT generation) AS distinct_generations,
       max(generation) - count(DISTINCT generation) AS missing
FROM g WHERE generation >= 1 GROUP BY appid, dbname, id
HAVING count(DISTINCT generation) <> max(generation)
