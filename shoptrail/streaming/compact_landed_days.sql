-- Lines and bytes (line feeds included) of each event date; a day this small is one file.
WITH s AS (
  SELECT topic_partition, record_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM topic_records
), t AS (
  SELECT *, CASE WHEN len(f) >= 5 THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t5 FROM s
), v AS (
  SELECT *, CASE WHEN regexp_full_match(t5, '[+-]?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS ts FROM t
), d AS (
  SELECT topic_partition, record_offset, line AS value, len(f) AS n_fields,
         CASE WHEN ts BETWEEN -62135596800 AND 253402300799
              THEN strftime(DATE '1970-01-01' + CAST((ts - (((ts % 86400) + 86400) % 86400)) // 86400 AS INTEGER), '%Y-%m-%d') END AS dt
  FROM v
)
SELECT dt, count(*)::BIGINT AS n_lines, sum(strlen(value) + 1)::BIGINT AS n_bytes, 1::BIGINT AS n_files
FROM d WHERE dt IS NOT NULL AND n_fields >= 5 GROUP BY dt
