-- Live orders whose total differs from the exact sum of their live lines.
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
totals AS (SELECT order_id, sum(line_amount) AS calculated_total FROM typed_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total_amount, CAST(t.calculated_total AS DECIMAL(28,2)) AS calculated_total,
       CAST(o.total_amount - t.calculated_total AS DECIMAL(29,2)) AS difference
FROM typed_orders o JOIN totals t ON o.order_id = t.order_id
WHERE o.total_amount IS NOT NULL AND o.total_amount <> t.calculated_total
