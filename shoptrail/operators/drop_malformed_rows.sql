-- CSV records with at least five fields whose stripped ts is a 64-bit integer.
WITH raw AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, '(?s),("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS f
  FROM behavior_lines WHERE line <> ''
), rec AS (
  SELECT file_name, line_no, len(f) AS n_fields,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
             THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                  || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
             ELSE x END) AS f
  FROM raw
), s AS (
  SELECT *, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM rec
)
SELECT file_name, line_no, f[1] AS user_id, f[2] AS product_id, f[3] AS category_id, f[4] AS behavior, f[5] AS ts
FROM s
WHERE n_fields >= 5 AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
