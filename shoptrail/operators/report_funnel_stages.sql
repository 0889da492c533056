-- The newest funnel day as three stage rows.
WITH c AS (
  SELECT dt,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS pv_uv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'cart')::BIGINT AS cart_uv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buy_uv
  FROM landed_events WHERE dt = (SELECT max(dt) FROM landed_events WHERE dt IS NOT NULL)
  GROUP BY dt
)
SELECT dt, 1::INTEGER AS stage_no, 'pv' AS stage, pv_uv AS users FROM c
UNION ALL SELECT dt, 2::INTEGER, 'cart', cart_uv FROM c
UNION ALL SELECT dt, 3::INTEGER, 'buy', buy_uv FROM c
ORDER BY stage_no
