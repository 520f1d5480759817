-- Fact table of orders: latest live orders rows.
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
)
SELECT * FROM typed_orders
