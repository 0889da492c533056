-- Well-formed history records (*.csv files) with ts in the analysed period, five text fields.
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
SELECT f[1] AS user_id, f[2] AS product_id, f[3] AS category_id, f[4] AS behavior, f[5] AS ts
FROM v WHERE ts_value BETWEEN 1511568000 AND 1512259199
