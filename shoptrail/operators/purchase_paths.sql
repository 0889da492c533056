WITH ev AS (
  SELECT user_id, product_id, behavior, ts FROM landed_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts BETWEEN 1511568000 AND 1512259199
), bought AS (SELECT user_id, product_id, min(ts) AS t FROM ev WHERE behavior = 'buy' GROUP BY ALL
), pairs AS (
  SELECT b.user_id, b.product_id, t, count(*) FILTER (behavior = 'pv') > 0 AS viewed, count(*) FILTER (behavior = 'cart') > 0 AS carted,
    count(*) FILTER (behavior = 'fav') > 0 AS faved, min(ts) AS started
  FROM bought b LEFT JOIN ev e
    ON e.user_id = b.user_id AND e.product_id = b.product_id AND e.ts <= t AND behavior IN ('pv', 'cart', 'fav')
  GROUP BY ALL
)
SELECT viewed, carted, faved, count(*) AS purchases, avg(t - started) AS avg_seconds FROM pairs GROUP BY viewed, carted, faved
