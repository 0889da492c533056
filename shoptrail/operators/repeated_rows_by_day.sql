-- Per landed day: rows, distinct events (NULLs equal) and rows repeating an earlier identical one.
WITH c AS (
  SELECT dt, user_id, product_id, category_id, behavior, ts, count(*) AS copies
  FROM landed_events WHERE dt IS NOT NULL
  GROUP BY dt, user_id, product_id, category_id, behavior, ts
)
SELECT dt, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_events,
       sum(copies - 1)::BIGINT AS repeated_rows
FROM c GROUP BY dt
