-- Product SCD2 history rebuilt from the change log.
WITH events AS (
  SELECT DISTINCT primary_key, sequence_number, operation, event_timestamp,
         CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
              THEN after_image END AS img
  FROM cdc_events
  WHERE table_name = 'products' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
),
parsed AS (
  SELECT primary_key, sequence_number, operation, event_timestamp,
         TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
         json_extract_string(img, '$.sku') AS sku,
         json_extract_string(img, '$.product_name') AS product_name,
         json_extract_string(img, '$.category') AS category,
         TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
         json_extract_string(img, '$.product_status') AS product_status
  FROM events
),
walked AS (
  SELECT *,
         max(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t,
         lag(operation) OVER w AS prev_op,
         lag(sku) OVER w AS prev_sku,
         lag(product_name) OVER w AS prev_product_name,
         lag(category) OVER w AS prev_category,
         lag(unit_price) OVER w AS prev_unit_price,
         lag(product_status) OVER w AS prev_product_status
  FROM parsed
  WINDOW w AS (PARTITION BY primary_key ORDER BY sequence_number)
),
bounds AS (
  SELECT *,
         operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (sku IS NOT DISTINCT FROM prev_sku AND product_name IS NOT DISTINCT FROM prev_product_name AND category IS NOT DISTINCT FROM prev_category AND unit_price IS NOT DISTINCT FROM prev_unit_price AND product_status IS NOT DISTINCT FROM prev_product_status)) AS opens
  FROM walked
  WHERE (operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (sku IS NOT DISTINCT FROM prev_sku AND product_name IS NOT DISTINCT FROM prev_product_name AND category IS NOT DISTINCT FROM prev_category AND unit_price IS NOT DISTINCT FROM prev_unit_price AND product_status IS NOT DISTINCT FROM prev_product_status)))
     OR (operation = 'DELETE' AND prev_op IS NOT NULL AND prev_op <> 'DELETE')
),
versions AS (
  SELECT *, lead(t) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS t_end FROM bounds
)
SELECT product_id, sku, product_name, category, unit_price, product_status, t AS effective_from, t_end AS effective_to, t_end IS NULL AS is_current
FROM versions WHERE opens
