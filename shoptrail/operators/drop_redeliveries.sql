SELECT user_id, product_id, category_id, behavior, ts, dt, landed_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, product_id, category_id, behavior, ts) AS deliveries,
    row_number() OVER (PARTITION BY user_id, product_id, category_id, behavior, ts
                       ORDER BY landed_at NULLS LAST, dt NULLS LAST) AS place
  FROM landed_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
) WHERE place = 1
UNION ALL
SELECT user_id, product_id, category_id, behavior, ts, dt, landed_at, 1 FROM landed_events WHERE user_id IS NULL OR ts IS NULL
