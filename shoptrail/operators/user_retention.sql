WITH active AS (
  SELECT DISTINCT user_id, CAST(ts // 86400 AS INTEGER) AS day
  FROM landed_events WHERE user_id IS NOT NULL AND ts BETWEEN 1511568000 AND 1512259199
), cohort AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id
), sizes AS (SELECT first_day, count(*) AS cohort_users FROM cohort GROUP BY first_day
), grid AS (SELECT first_day, cohort_users, unnest(range(first_day, 1512259199 // 86400 + 1)) AS day FROM sizes
), back AS (SELECT first_day, day, count(*) AS n FROM active JOIN cohort USING (user_id) GROUP BY first_day, day)
SELECT CAST(DATE '1970-01-01' + g.first_day AS VARCHAR) AS cohort_day, CAST(g.day - g.first_day AS INTEGER) AS day_offset,
  cohort_users, coalesce(n, 0) AS active_users,
  ((20000 * coalesce(n, 0) + cohort_users) // (2 * cohort_users)) / 100.0 AS retention_pct
FROM grid g LEFT JOIN back b ON g.first_day = b.first_day AND g.day = b.day
