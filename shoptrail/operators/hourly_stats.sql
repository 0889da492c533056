-- Per landed day and UTC hour of ts (non-negative remainder): rows and distinct users.
SELECT dt,
       (((ts % 86400) + 86400) % 86400 // 3600)::INTEGER AS hour,
       count(*)::BIGINT AS pv,
       count(DISTINCT user_id)::BIGINT AS uv
FROM landed_events
WHERE dt IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
