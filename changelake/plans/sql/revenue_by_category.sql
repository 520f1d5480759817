-- Revenue of paid orders per product category.
WITH ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
live_orders AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_orders WHERE rn = 1 AND operation <> 'DELETE'
),
typed_orders AS (
  SELECT sequence_number, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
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
  SELECT sequence_number, TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
       json_extract_string(img, '$.sku') AS sku,
       json_extract_string(img, '$.product_name') AS product_name,
       json_extract_string(img, '$.category') AS category,
       TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
       json_extract_string(img, '$.product_status') AS product_status
  FROM live_products
),
orders1 AS (
  SELECT * FROM typed_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC) = 1
),
products1 AS (
  SELECT * FROM typed_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sequence_number DESC) = 1
)
SELECT p.category, count(*) AS n_lines, CAST(sum(i.quantity) AS BIGINT) AS quantity,
       CAST(sum(i.line_amount) AS DECIMAL(28,2)) AS revenue
FROM typed_order_items i
JOIN orders1 o ON o.order_id = i.order_id AND o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED')
JOIN products1 p ON p.product_id = i.product_id
GROUP BY p.category
