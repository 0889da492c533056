-- Per landed day: all rows, distinct non-NULL users, and exact-match behaviour counts.
SELECT dt,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv_count,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy_count,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav_count
FROM landed_events
WHERE dt IS NOT NULL
GROUP BY dt
