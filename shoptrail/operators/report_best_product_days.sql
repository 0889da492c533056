-- The ten best stored (product, day) ranking rows across all days.
WITH r AS (
  SELECT product_id, pv, product_rank, dt FROM (
    SELECT dt, product_id, count(*)::BIGINT AS pv,
           (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, product_id ASC))::INTEGER AS product_rank
    FROM landed_events
    WHERE dt IS NOT NULL AND product_id IS NOT NULL AND behavior = 'pv'
    GROUP BY dt, product_id
  ) WHERE product_rank <= 10
)
SELECT * FROM r ORDER BY pv DESC, dt ASC, product_id ASC LIMIT 10
