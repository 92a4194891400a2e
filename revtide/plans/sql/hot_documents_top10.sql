-- The ten most revised documents of each namespace.
SELECT appid, dbname, CAST(rank AS INTEGER) AS rank, id, revisions FROM (
  SELECT appid, dbname, id, count(*) AS revisions,
         row_number() OVER (PARTITION BY appid, dbname ORDER BY count(*) DESC, id) AS rank
  FROM revstore GROUP BY appid, dbname, id
) WHERE rank <= 10
