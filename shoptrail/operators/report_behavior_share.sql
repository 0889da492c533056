-- The newest day's four behaviour counts with their share of the four's sum, half up to 2 places.
WITH d AS (
  SELECT dt,
         count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv,
         count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS buy,
         count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS cart,
         count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS fav
  FROM landed_events WHERE dt = (SELECT max(dt) FROM landed_events WHERE dt IS NOT NULL)
  GROUP BY dt
), l AS (
  SELECT dt, 1 AS o, 'pv' AS behavior, pv AS n, pv + buy + cart + fav AS s FROM d
  UNION ALL SELECT dt, 2, 'buy', buy, pv + buy + cart + fav FROM d
  UNION ALL SELECT dt, 3, 'cart', cart, pv + buy + cart + fav FROM d
  UNION ALL SELECT dt, 4, 'fav', fav, pv + buy + cart + fav FROM d
)
SELECT dt, behavior, n,
       CASE WHEN s = 0 THEN NULL ELSE ((20000 * n::HUGEINT + s) // (2 * s))::DOUBLE / 100 END AS pct
FROM l ORDER BY o
