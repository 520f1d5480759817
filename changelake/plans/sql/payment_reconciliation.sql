-- Paid, shipped or delivered orders whose successful payments differ from the total.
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
paid AS (
  SELECT order_id, sum(amount) AS paid, count(*) AS n_success
  FROM typed_payment_attempts WHERE payment_status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.order_status, o.total_amount,
       CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid, coalesce(p.n_success, 0) AS n_success
FROM typed_orders o LEFT JOIN paid p ON o.order_id = p.order_id
WHERE o.order_status IN ('PAID', 'SHIPPED', 'DELIVERED')
  AND (o.total_amount IS NULL OR o.total_amount <> coalesce(p.paid, 0))
