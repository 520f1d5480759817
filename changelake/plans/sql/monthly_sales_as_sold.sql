-- Paid order lines by month, with the product category and customer status of the time of the order.
WITH events AS (
  SELECT DISTINCT table_name, primary_key, sequence_number, operation, event_timestamp,
         CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM cdc_events
),
live AS (
  SELECT *, first_value(sequence_number) OVER w AS created, date_trunc('month', first_value(event_timestamp) OVER w)::DATE AS month
  FROM events
  WINDOW w AS (PARTITION BY table_name, primary_key ORDER BY sequence_number)
  QUALIFY row_number() OVER (PARTITION BY table_name, primary_key ORDER BY sequence_number DESC) = 1
),
orders AS (
  SELECT created, month, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(img, '$.order_status') AS order_status,
         CAST(TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS VARCHAR) AS customer
  FROM live WHERE table_name = 'orders' AND operation <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sequence_number DESC) = 1
),
lines AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
         CAST(TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS VARCHAR) AS product,
         TRY_CAST(json_extract_string(img, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(regexp_extract(img, '"line_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS line_amount
  FROM live WHERE table_name = 'order_items' AND operation <> 'DELETE'
),
sold AS (SELECT * FROM lines JOIN orders USING (order_id) WHERE order_status IN ('PAID', 'SHIPPED', 'DELIVERED')),
products AS (SELECT * FROM events WHERE table_name = 'products'),
customers AS (SELECT * FROM events WHERE table_name = 'customers'),
with_product AS (
  SELECT s.*, json_extract_string(p.img, '$.category') AS category
  FROM sold s ASOF LEFT JOIN products p ON s.product = p.primary_key AND s.created > p.sequence_number
),
with_customer AS (
  SELECT s.*, json_extract_string(c.img, '$.customer_status') AS customer_status
  FROM with_product s ASOF LEFT JOIN customers c ON s.customer = c.primary_key AND s.created > c.sequence_number
)
SELECT month, category, customer_status, count(DISTINCT order_id) AS n_orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(line_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM with_customer GROUP BY 1, 2, 3
