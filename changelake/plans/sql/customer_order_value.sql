-- Per customer: live orders, cancelled ones, and value of the others.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
live AS (
  SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
),
orders AS (
  SELECT TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(img, '$.order_status') AS order_status,
         TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS total_amount
  FROM live
)
SELECT customer_id, count(*) AS n_orders,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS n_cancelled,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_status IS DISTINCT FROM 'CANCELLED'), 0) AS DECIMAL(28,2)) AS order_value
FROM orders GROUP BY customer_id
