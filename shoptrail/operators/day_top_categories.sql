-- The ten most viewed categories of 2017-11-28.
SELECT category_id, pv, category_rank, dt FROM (
  SELECT dt, category_id, count(*)::BIGINT AS pv,
         (row_number() OVER (ORDER BY count(*) DESC, category_id ASC))::INTEGER AS category_rank
  FROM landed_events
  WHERE dt = '2017-11-28' AND category_id IS NOT NULL AND behavior = 'pv'
  GROUP BY dt, category_id
) WHERE category_rank <= 10
