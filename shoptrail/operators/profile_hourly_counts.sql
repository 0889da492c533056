-- Datable landed events per absolute UTC hour.
WITH h AS (
  SELECT ts - (((ts % 3600) + 3600) % 3600) AS hour_start FROM landed_events
  WHERE ts BETWEEN -62135596800 AND 253402300799
)
SELECT hour_start, strftime(make_timestamp(hour_start * 1000000), '%Y-%m-%d %H:00') AS hour_label,
       count(*)::BIGINT AS n
FROM h GROUP BY hour_start ORDER BY hour_start
