-- The ten most viewed products of each five-minute sliding window.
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
, win AS (
  SELECT minute_start - 60 * k AS window_start, product_id FROM ev, range(0, 5) r(k) WHERE behavior = 'pv'
), c AS (
  SELECT window_start, product_id, count(*)::BIGINT AS pv FROM win GROUP BY window_start, product_id
), r AS (
  SELECT to_timestamp(window_start + 300) AS window_end, product_id, pv,
         (row_number() OVER (PARTITION BY window_start ORDER BY pv DESC, product_id ASC))::INTEGER AS product_rank
  FROM c
)
SELECT * FROM r WHERE product_rank <= 10
