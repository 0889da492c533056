-- Hourly stats rows of the greatest landed day.
WITH d AS (SELECT max(dt) AS dt FROM landed_events WHERE dt IS NOT NULL)
SELECT e.dt, (((ts % 86400) + 86400) % 86400 // 3600)::INTEGER AS hour,
       count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv
FROM landed_events e JOIN d ON e.dt = d.dt
WHERE ts IS NOT NULL
GROUP BY 1, 2
