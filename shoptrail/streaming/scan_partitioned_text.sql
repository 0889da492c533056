-- Landed topic lines read with schema on read: plain split, exact integers or NULL.
WITH s AS (
  SELECT topic_partition, record_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM topic_records
), t AS (
  SELECT *, CASE WHEN len(f) >= 5 THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t5 FROM s
), v AS (
  SELECT *, CASE WHEN regexp_full_match(t5, '[+-]?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS ts FROM t
), d AS (
  SELECT topic_partition, record_offset, line AS value, len(f) AS n_fields,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799
              THEN strftime(DATE '1970-01-01' + CAST((ts - (((ts % 86400) + 86400) % 86400)) // 86400 AS INTEGER), '%Y-%m-%d') END AS dt
  FROM v
)
, p AS (SELECT string_split(value, ',') AS x, dt FROM d WHERE dt IS NOT NULL AND n_fields >= 5)
SELECT CASE WHEN regexp_full_match(x[1], '[+-]?[0-9]+') THEN TRY_CAST(x[1] AS BIGINT) END AS user_id,
       CASE WHEN regexp_full_match(x[2], '[+-]?[0-9]+') THEN TRY_CAST(x[2] AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(x[3], '[+-]?[0-9]+') THEN TRY_CAST(x[3] AS BIGINT) END AS category_id,
       x[4] AS behavior,
       CASE WHEN regexp_full_match(x[5], '[+-]?[0-9]+') THEN TRY_CAST(x[5] AS BIGINT) END AS ts,
       dt
FROM p
