-- Hourly stats rows of 2017-11-28.
SELECT dt,
       (((ts % 86400) + 86400) % 86400 // 3600)::INTEGER AS hour,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv
FROM landed_events
WHERE dt = '2017-11-28' AND ts IS NOT NULL
GROUP BY 1, 2
