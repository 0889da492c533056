-- Each report call with its validated date and top, or the first reason it is refused.
WITH r AS (
  SELECT request_id, endpoint, date_param, top_param,
         endpoint IN ('daily', 'funnel', 'best_product_days', 'best_category_days', 'live', 'hourly',
                      'top_products', 'top_categories', 'hot_products') AS known,
         endpoint IN ('hourly', 'top_products', 'top_categories') AS uses_date,
         endpoint IN ('top_products', 'top_categories') AS needs_date,
         endpoint IN ('top_products', 'top_categories', 'hot_products') AS uses_top,
         coalesce(regexp_full_match(date_param, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND substr(date_param, 1, 4) <> '0000'
                  AND strftime(TRY_CAST(date_param AS DATE), '%Y-%m-%d') = date_param, false) AS date_ok,
         coalesce(regexp_full_match(top_param, '[0-9]+')
                  AND TRY_CAST(top_param AS HUGEINT) BETWEEN 1 AND 2147483647, false) AS top_ok
  FROM report_requests
), x AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_endpoint'
                 WHEN needs_date AND date_param IS NULL THEN 'missing_date'
                 WHEN uses_date AND date_param IS NOT NULL AND NOT date_ok THEN 'bad_date'
                 WHEN uses_top AND top_param IS NOT NULL AND NOT top_ok THEN 'bad_top' END AS reason
  FROM r
)
SELECT request_id, endpoint, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL AND uses_date THEN date_param END AS dt,
       CASE WHEN reason IS NULL AND uses_top THEN coalesce(TRY_CAST(top_param AS INTEGER), 10) END::INTEGER AS top_n
FROM x
