-- For each product, the ten products most often bought by the same user on the same landed day.
WITH items AS (
  SELECT DISTINCT dt, user_id, product_id FROM landed_events
  WHERE behavior = 'buy' AND dt IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*)::BIGINT AS baskets
  FROM items a JOIN items b ON a.dt = b.dt AND a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, companion_id)::INT AS companion_rank FROM pairs
)
SELECT * FROM ranked WHERE companion_rank <= 10
