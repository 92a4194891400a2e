-- Every revision with its feed position, number within the document and predecessor.
SELECT appid, dbname, id, rev, global_seq,
       CAST(row_number() OVER (PARTITION BY appid, dbname ORDER BY global_seq, id, rev) AS BIGINT) AS seq,
       CAST(row_number() OVER (PARTITION BY appid, dbname, id ORDER BY global_seq, rev) AS BIGINT) AS revision_number,
       lag(rev) OVER (PARTITION BY appid, dbname, id ORDER BY global_seq, rev) AS prev_rev,
       CASE WHEN regexp_full_match(split_part(rev, '-', 1), '[0-9]+')
            THEN TRY_CAST(split_part(rev, '-', 1) AS BIGINT) END AS generation,
       row_number() OVER (PARTITION BY appid, dbname, id ORDER BY global_seq DESC, rev DESC) = 1 AS is_head
FROM revstore
