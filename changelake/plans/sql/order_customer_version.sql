-- For each live order, the customer's state when the order was created.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn,
         min(sequence_number) OVER (PARTITION BY primary_key) AS point
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
orders AS (
  SELECT point,
         TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id
  FROM (SELECT point, CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked WHERE rn = 1 AND operation <> 'DELETE')
),
customer_events AS (
  SELECT DISTINCT primary_key, sequence_number, operation, after_image FROM cdc_events WHERE table_name = 'customers'
),
matched AS (
  SELECT o.order_id, o.customer_id,
         (SELECT arg_max(struct_pack(op := c.operation, image := c.after_image), c.sequence_number)
          FROM customer_events c
          WHERE c.primary_key = CAST(o.customer_id AS VARCHAR) AND c.sequence_number < o.point) AS ev
  FROM orders o
),
order_images AS (
  SELECT order_id, customer_id,
         CASE WHEN ev.op <> 'DELETE' AND json_valid(ev.image) THEN ev.image END AS img
  FROM matched
)
SELECT order_id, customer_id,
       json_extract_string(img, '$.customer_status') AS customer_status,
       json_extract_string(img, '$.email') AS email
FROM order_images
