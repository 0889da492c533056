-- Funnel stats of 2017-11-28 as exactly one row.
WITH c AS (
  SELECT count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS pv_uv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'cart')::BIGINT AS cart_uv,
         count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buy_uv
  FROM landed_events
  WHERE dt = '2017-11-28'
)
SELECT '2017-11-28' AS dt, pv_uv, cart_uv, buy_uv,
       CASE WHEN pv_uv = 0 THEN NULL
            ELSE ((20000 * cart_uv::HUGEINT + pv_uv) // (2 * pv_uv))::DOUBLE / 10000 END AS pv_to_cart_rate,
       CASE WHEN cart_uv = 0 THEN NULL
            ELSE ((20000 * buy_uv::HUGEINT + cart_uv) // (2 * cart_uv))::DOUBLE / 10000 END AS cart_to_buy_rate
FROM c
