-- The ten most viewed products of 2017-11-28.
SELECT product_id, pv, product_rank, dt FROM (
  SELECT dt, product_id, count(*)::BIGINT AS pv,
         (row_number() OVER (ORDER BY count(*) DESC, product_id ASC))::INTEGER AS product_rank
  FROM landed_events
  WHERE dt = '2017-11-28' AND product_id IS NOT NULL AND behavior = 'pv'
  GROUP BY dt, product_id
) WHERE product_rank <= 10
