-- Pairs of products that share orders, with their lift over chance.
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
baskets AS (
  SELECT DISTINCT order_id, product_id FROM typed_order_items i
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM typed_orders o WHERE o.order_id = i.order_id AND o.order_status IS DISTINCT FROM 'CANCELLED')
),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, n_orders,
       n_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b
