-- Key values held by more than one latest-state row.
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
)
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS n_rows FROM typed_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM typed_products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, count(*) FROM typed_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id, count(*) FROM typed_order_items GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payment_attempts', payment_attempt_id, count(*) FROM typed_payment_attempts GROUP BY 2 HAVING count(*) > 1
