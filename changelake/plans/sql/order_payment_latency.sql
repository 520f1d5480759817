-- Per live order: creation time, first successful payment time and the seconds between.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn,
         first_value(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS created_at
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
orders AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id, created_at, sequence_number
  FROM (SELECT created_at, sequence_number,
               CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked WHERE rn = 1 AND operation <> 'DELETE')
),
orders1 AS (
  SELECT * FROM orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC) = 1
),
payments AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(img, '$.payment_status') AS payment_status, event_timestamp
  FROM (SELECT event_timestamp,
               CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM cdc_events WHERE table_name = 'payment_attempts' AND operation IN ('INSERT', 'UPDATE'))
),
first_success AS (
  SELECT order_id, min(event_timestamp) AS first_success_at FROM payments
  WHERE payment_status = 'SUCCESS' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.created_at, f.first_success_at,
       (epoch_us(f.first_success_at) - epoch_us(o.created_at)) / 1000000.0 AS latency_seconds
FROM orders1 o LEFT JOIN first_success f ON f.order_id = o.order_id
