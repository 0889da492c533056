WITH ev AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS silence
  FROM landed_events WHERE user_id IS NOT NULL AND ts BETWEEN 1511568000 AND 1512259199
), numbered AS (
  SELECT *, sum(CASE WHEN silence > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM ev
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(DISTINCT product_id) AS products,
  count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
  count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
