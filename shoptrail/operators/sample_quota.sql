-- Per-hour quota 1 + round_half_even(max(T - H, 0) * n / N) over in-period rows, T = 1000000.
WITH h AS (
  SELECT ts - (((ts % 3600) + 3600) % 3600) AS hour_start, count(*)::BIGINT AS n
  FROM landed_events WHERE ts BETWEEN 1511568000 AND 1512259199 GROUP BY 1
), t AS (SELECT sum(n)::HUGEINT AS big_n, count(*)::HUGEINT AS big_h FROM h),
q AS (
  SELECT hour_start, n, greatest(1000000 - big_h, 0) * n AS num, big_n AS den FROM h, t
)
SELECT hour_start, n,
       (1 + CASE WHEN 2 * (num % den) > den THEN num // den + 1
                 WHEN 2 * (num % den) = den AND (num // den) % 2 = 1 THEN num // den + 1
                 ELSE num // den END)::BIGINT AS quota
FROM q
