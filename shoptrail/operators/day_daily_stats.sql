-- Daily stats of 2017-11-28 as exactly one row; behaviour counts NULL when the day is empty.
SELECT '2017-11-28' AS dt,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv,
       sum(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END)::BIGINT AS pv_count,
       sum(CASE WHEN behavior = 'buy' THEN 1 ELSE 0 END)::BIGINT AS buy_count,
       sum(CASE WHEN behavior = 'cart' THEN 1 ELSE 0 END)::BIGINT AS cart_count,
       sum(CASE WHEN behavior = 'fav' THEN 1 ELSE 0 END)::BIGINT AS fav_count
FROM landed_events
WHERE dt = '2017-11-28'
