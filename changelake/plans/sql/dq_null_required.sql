-- NULL counts of required columns in the latest-state tables.
WITH ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers')
),
live_customers AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_customers WHERE rn = 1 AND operation <> 'DELETE'
),
typed_customers AS (
  SELECT TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(img, '$.email') AS email,
       json_extract_string(img, '$.first_name') AS first_name,
       json_extract_string(img, '$.last_name') AS last_name,
       json_extract_string(img, '$.phone') AS phone,
       json_extract_string(img, '$.customer_status') AS customer_status
  FROM live_customers
),
ranked_products AS (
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
),
ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
live_orders AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_orders WHERE rn = 1 AND operation <> 'DELETE'
),
typed_orders AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(img, '$.order_status') AS order_status,
       TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS total_amount
  FROM live_orders
),
ranked_order_items AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items')
),
live_order_items AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_order_items WHERE rn = 1 AND operation <> 'DELETE'
),
typed_order_items AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_item_id') AS BIGINT) AS order_item_id,
       TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
       TRY_CAST(json_extract_string(img, '$.quantity') AS INTEGER) AS quantity,
       TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
       TRY_CAST(regexp_extract(img, '"line_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS line_amount
  FROM live_order_items
),
ranked_payment_attempts AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts')
),
live_payment_attempts AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_payment_attempts WHERE rn = 1 AND operation <> 'DELETE'
),
typed_payment_attempts AS (
  SELECT TRY_CAST(json_extract_string(img, '$.payment_attempt_id') AS BIGINT) AS payment_attempt_id,
       TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
       json_extract_string(img, '$.payment_status') AS payment_status,
       json_extract_string(img, '$.gateway_transaction_id') AS gateway_transaction_id,
       TRY_CAST(regexp_extract(img, '"amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS amount
  FROM live_payment_attempts
),
counts AS (
  
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM typed_customers  UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS n_null FROM typed_customers  UNION ALL SELECT 'customers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS n_null FROM typed_customers  UNION ALL SELECT 'customers' AS table_name, 'customer_status' AS column_name, count(*) FILTER (WHERE customer_status IS NULL) AS n_null FROM typed_customers  UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS n_null FROM typed_products  UNION ALL SELECT 'products' AS table_name, 'sku' AS column_name, count(*) FILTER (WHERE sku IS NULL) AS n_null FROM typed_products  UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS n_null FROM typed_products  UNION ALL SELECT 'products' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS n_null FROM typed_products  UNION ALL SELECT 'products' AS table_name, 'product_status' AS column_name, count(*) FILTER (WHERE product_status IS NULL) AS n_null FROM typed_products  UNION ALL SELECT 'orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM typed_orders  UNION ALL SELECT 'orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM typed_orders  UNION ALL SELECT 'orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS n_null FROM typed_orders  UNION ALL SELECT 'orders' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS n_null FROM typed_orders  UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'order_items' AS table_name, 'line_amount' AS column_name, count(*) FILTER (WHERE line_amount IS NULL) AS n_null FROM typed_order_items  UNION ALL SELECT 'payment_attempts' AS table_name, 'payment_attempt_id' AS column_name, count(*) FILTER (WHERE payment_attempt_id IS NULL) AS n_null FROM typed_payment_attempts  UNION ALL SELECT 'payment_attempts' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM typed_payment_attempts  UNION ALL SELECT 'payment_attempts' AS table_name, 'payment_status' AS column_name, count(*) FILTER (WHERE payment_status IS NULL) AS n_null FROM typed_payment_attempts  UNION ALL SELECT 'payment_attempts' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS n_null FROM typed_payment_attempts
)
SELECT * FROM counts WHERE n_null > 0
