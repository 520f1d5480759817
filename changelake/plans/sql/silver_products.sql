-- Latest live products rows, typed.
WITH ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products')
),
live_products AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_products WHERE rn = 1 AND operation <> 'DELETE'
),
typed_products AS (
  SELECT TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
       json_extract_string(img, '$.sku') AS sku,
       json_extract_string(img, '$.product_name') AS product_name,
       json_extract_string(img, '$.category') AS category,
       TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
       json_extract_string(img, '$.product_status') AS product_status
  FROM live_products
)
SELECT * FROM typed_products
