-- Datable landed events per UTC day of ts.
SELECT strftime(DATE '1970-01-01' + CAST((ts - (((ts % 86400) + 86400) % 86400)) // 86400 AS INTEGER), '%Y-%m-%d') AS day,
       count(*)::BIGINT AS n
FROM landed_events
WHERE ts BETWEEN -62135596800 AND 253402300799
GROUP BY 1 ORDER BY 1
