-- Topic lines parsed as the live job does: stripped fields, integer ids and ts, bad lines dropped.
WITH s AS (
  SELECT topic_partition, record_offset, arrival_ts,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM topic_records
), t AS (
  SELECT topic_partition, record_offset, arrival_ts,
         list_transform(f[1:5], lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS g
  FROM s WHERE len(f) >= 5
), v AS (
  SELECT topic_partition, record_offset, arrival_ts,
         CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(g[2], '[+-]?[0-9]+') THEN TRY_CAST(g[2] AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(g[3], '[+-]?[0-9]+') THEN TRY_CAST(g[3] AS BIGINT) END AS category_id,
         g[4] AS behavior,
         CASE WHEN regexp_full_match(g[5], '[+-]?[0-9]+') THEN TRY_CAST(g[5] AS BIGINT) END AS ts
  FROM t
)
SELECT * FROM v
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
