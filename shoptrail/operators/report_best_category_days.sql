-- The ten best stored (category, day) ranking rows across all days.
WITH r AS (
  SELECT category_id, pv, category_rank, dt FROM (
    SELECT dt, category_id, count(*)::BIGINT AS pv,
           (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, category_id ASC))::INTEGER AS category_rank
    FROM landed_events
    WHERE dt IS NOT NULL AND category_id IS NOT NULL AND behavior = 'pv'
    GROUP BY dt, category_id
  ) WHERE category_rank <= 10
)
SELECT * FROM r ORDER BY pv DESC, dt ASC, category_id ASC LIMIT 10
