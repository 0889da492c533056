-- History records per absolute UTC hour, well-formed and datable, no period filter.
WITH raw AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, '(?s),("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS f
  FROM behavior_lines WHERE ends_with(file_name, '.csv')
), rec AS (
  SELECT file_name, line_no, len(f) AS n_fields,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
             THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                  || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
             ELSE x END) AS f
  FROM raw
), s AS (
  SELECT *, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM rec
), v AS (
  SELECT *, CASE WHEN n_fields >= 5 AND regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts_value
  FROM s
)
, h AS (
  SELECT ts_value - (((ts_value % 3600) + 3600) % 3600) AS hour_start FROM v
  WHERE ts_value BETWEEN -62135596800 AND 253402300799
)
SELECT hour_start, strftime(make_timestamp(hour_start * 1000000), '%Y-%m-%d %H:00') AS hour_label,
       strftime(make_timestamp(hour_start * 1000000), '%Y-%m-%d') AS day, count(*)::BIGINT AS n
FROM h GROUP BY hour_start ORDER BY hour_start
