-- Landed days with rows landed after 2017-12-03 00:00:00 UTC.
SELECT dt, count(*)::BIGINT AS late_rows, max(landed_at) AS last_landed_at
FROM landed_events
WHERE dt IS NOT NULL AND landed_at > TIMESTAMPTZ '2017-12-03 00:00:00+00'
GROUP BY dt
