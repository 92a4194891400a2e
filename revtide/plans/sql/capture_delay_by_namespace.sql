-- Delay between change and poll per namespace.
WITH p AS (
  SELECT u.*, json_valid(u.record) AND json_type(u.record) = 'OBJECT' AS is_object
  FROM app_updates u
), q AS (
  SELECT p.*,
         CASE WHEN is_object THEN json_type(record, '$.id') END AS id_t,
         CASE WHEN is_object THEN json_type(record, '$.last_update') END AS lu_t,
         CASE WHEN is_object THEN json_extract_string(record, '$.last_update') END AS lu_s
  FROM p
), v AS (
  SELECT q.*,
         CASE WHEN id_t = 'VARCHAR' THEN json_extract_string(record, '$.id') END AS id,
         CASE WHEN lu_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(make_timestamp(CAST(round(TRY_CAST(lu_s AS DECIMAL(38, 6)) * 1000000) AS BIGINT)) AS TIMESTAMPTZ)
              WHEN lu_t = 'VARCHAR'
               AND regexp_full_match(lu_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(lu_s AS TIMESTAMPTZ) END AS last_update
  FROM q
), valid AS (
  SELECT * FROM v WHERE id IS NOT NULL AND last_update IS NOT NULL
), d AS (
  SELECT appid, dbname, (epoch_us(polled_at) - epoch_us(last_update)) / 1e6 AS delay FROM valid
)
SELECT appid, dbname, count(*) AS records, min(delay) AS min_delay, avg(delay) AS avg_delay,
       max(delay) AS max_delay, CAST(sum(CASE WHEN delay < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative
FROM d GROUP BY appid, dbname
