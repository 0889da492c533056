-- Topic lines that cannot be dated, with the reason.
WITH s AS (
  SELECT topic_partition, record_offset, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM topic_records
), t AS (
  SELECT *, CASE WHEN len(f) >= 5 THEN regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS t5 FROM s
), v AS (
  SELECT *, CASE WHEN regexp_full_match(t5, '[+-]?[0-9]+') THEN TRY_CAST(t5 AS BIGINT) END AS ts FROM t
)
SELECT topic_partition, record_offset, line AS value,
       CASE WHEN len(f) < 5 OR line = '' THEN 'too_few_fields' ELSE 'bad_timestamp' END AS reason
FROM v
WHERE len(f) < 5 OR line = '' OR ts IS NULL OR ts NOT BETWEEN -62135596800 AND 253402300799
