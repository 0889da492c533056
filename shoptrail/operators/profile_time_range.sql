-- Count, first and last ts of datable landed events, with UTC labels.
WITH e AS (SELECT ts FROM landed_events WHERE ts BETWEEN -62135596800 AND 253402300799),
a AS (SELECT count(*)::BIGINT AS total, min(ts) AS min_ts, max(ts) AS max_ts FROM e)
SELECT total, min_ts, max_ts,
       strftime(make_timestamp(min_ts * 1000000), '%Y-%m-%d %H:%M:%S') AS min_time,
       strftime(make_timestamp(max_ts * 1000000), '%Y-%m-%d %H:%M:%S') AS max_time
FROM a
