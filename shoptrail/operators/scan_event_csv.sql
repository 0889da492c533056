-- Each non-empty line as one CSV record: quoted fields unquoted, nothing trimmed.
WITH raw AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, '(?s),("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS f
  FROM behavior_lines WHERE line <> ''
), clean AS (
  SELECT file_name, line_no,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
             THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                  || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
             ELSE x END) AS f
  FROM raw
)
SELECT file_name, line_no, len(f)::INTEGER AS n_fields,
       f[1] AS user_id, f[2] AS product_id, f[3] AS category_id, f[4] AS behavior, f[5] AS ts
FROM clean
