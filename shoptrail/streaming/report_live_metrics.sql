-- Live panel at 2017-12-02 12:00:00 UTC: total before it, and the last closed non-empty minute.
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
         epoch_us(arrival_ts) AS clock_us,
         CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(g[2], '[+-]?[0-9]+') THEN TRY_CAST(g[2] AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(g[3], '[+-]?[0-9]+') THEN TRY_CAST(g[3] AS BIGINT) END AS category_id,
         g[4] AS behavior,
         CASE WHEN regexp_full_match(g[5], '[+-]?[0-9]+') THEN TRY_CAST(g[5] AS BIGINT) END AS ts
  FROM t
), ev AS (
  SELECT *, (clock_us - (((clock_us % 60000000) + 60000000) % 60000000)) // 1000000 AS minute_start
  FROM v WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
)
, b AS (SELECT * FROM ev WHERE clock_us < 1512216000000000),
m AS (SELECT minute_start, count(*) AS n, count(DISTINCT user_id) AS u FROM b GROUP BY minute_start),
last AS (SELECT max(minute_start) AS ms FROM m WHERE minute_start + 60 <= 1512216000)
SELECT (SELECT count(*) FROM b)::BIGINT AS total_pv,
       coalesce((SELECT n FROM m, last WHERE m.minute_start = last.ms), 0)::BIGINT AS minute_pv,
       coalesce((SELECT u FROM m, last WHERE m.minute_start = last.ms), 0)::BIGINT AS minute_uv
