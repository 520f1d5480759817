-- The eleven datasets with their metadata and row counts, and whether both gates pass.
SELECT d.*,
       NOT EXISTS (SELECT 1 FROM (-- Every contract violation of the change events in one report.
WITH checked AS (
  SELECT DISTINCT sequence_number, table_name, primary_key, after_image AS img FROM cdc_events
  WHERE operation IN ('INSERT', 'UPDATE') AND table_name IN (SELECT table_name FROM schema_contract)
    AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
),
cells AS (
  SELECT c.sequence_number, c.table_name, c.primary_key, s.column_name, s.type_name,
         list_contains(json_keys(c.img), s.column_name) AS present,
         json_type(c.img, '$.' || s.column_name) AS kind,
         json_extract_string(c.img, '$.' || s.column_name) AS text,
         regexp_extract(c.img, '"' || s.column_name || '"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS raw_number
  FROM checked c JOIN schema_contract s ON s.table_name = c.table_name
),
typed AS (
  SELECT *,
         present AND kind IS NOT NULL AND kind <> 'NULL' AND NOT (
           CASE WHEN type_name IN ('bigint', 'integer') THEN kind IN ('UBIGINT', 'BIGINT')
                WHEN type_name LIKE 'decimal%' THEN kind IN ('UBIGINT', 'BIGINT')
                     OR (kind = 'DOUBLE' AND regexp_full_match(raw_number, '-?[0-9]+(\.[0-9]{1,2})?'))
                ELSE kind = 'VARCHAR' END) AS wrong_kind,
         CASE WHEN (table_name, column_name) IN (('customers', 'customer_id'), ('products', 'product_id'),
                   ('orders', 'order_id'), ('order_items', 'order_item_id'), ('payment_attempts', 'payment_attempt_id'))
              THEN coalesce(CAST(TRY_CAST(text AS BIGINT) AS VARCHAR), text) END AS key_text,
         coalesce(CAST(TRY_CAST(text AS BIGINT) AS VARCHAR), text) AS ref_text
  FROM cells
),
writes AS (
  SELECT DISTINCT sequence_number, table_name, after_image FROM cdc_events
  WHERE operation IN ('INSERT', 'UPDATE') AND table_name IN (SELECT table_name FROM schema_contract)
),
enum_values AS (
  SELECT c.sequence_number, c.table_name, e.column_name, json_extract_string(c.img, '$.' || e.column_name) AS value
  FROM checked c JOIN (SELECT DISTINCT column_name FROM enum_contract) e ON list_contains(json_keys(c.img), e.column_name)
),
violations AS (
  SELECT sequence_number, table_name, NULL AS column_name, 'MALFORMED' AS violation_type, NULL AS value FROM writes
  WHERE NOT coalesce(CASE WHEN json_valid(after_image) THEN json_type(after_image) = 'OBJECT' END, false)
  UNION ALL
  SELECT sequence_number, table_name, column_name, 'COLUMN_MISSING', NULL FROM typed
  WHERE NOT present AND column_name NOT IN ('created_at', 'updated_at', 'attempt_timestamp')
  UNION ALL
  SELECT sequence_number, table_name, column_name, 'NULL_REQUIRED', NULL FROM typed
  WHERE present AND kind = 'NULL' AND column_name NOT IN ('last_name', 'phone', 'category', 'gateway_transaction_id')
  UNION ALL
  SELECT sequence_number, table_name, column_name, 'TYPE_CHANGE', NULL FROM typed WHERE wrong_kind
  UNION ALL
  SELECT sequence_number, table_name, column_name, 'ENUM_VALUE', value FROM enum_values v
  WHERE value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM enum_contract a WHERE a.column_name = v.column_name AND a.allowed_value = v.value)
  UNION ALL
  SELECT sequence_number, table_name, column_name, 'KEY_MISMATCH', NULL FROM typed
  WHERE key_text IS NOT NULL AND key_text <> primary_key
)
SELECT table_name, column_name, violation_type, value, count(*) AS n_events, min(sequence_number) AS first_sequence
FROM violations GROUP BY ALL
UNION ALL
SELECT DISTINCT table_name, NULL, 'TABLE_MISSING', NULL, 0, NULL FROM schema_contract
WHERE table_name NOT IN (SELECT table_name FROM cdc_events)
))
   AND NOT EXISTS (SELECT 1 FROM (-- Every data quality rule with its failure count and verdict.
WITH ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers')
),
typed_customers AS (
  SELECT TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id, json_extract_string(img, '$.email') AS email, json_extract_string(img, '$.first_name') AS first_name, json_extract_string(img, '$.last_name') AS last_name, json_extract_string(img, '$.phone') AS phone, json_extract_string(img, '$.customer_status') AS customer_status
  FROM (SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked_customers WHERE rn = 1 AND operation <> 'DELETE')
),
ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products')
),
typed_products AS (
  SELECT TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id, json_extract_string(img, '$.sku') AS sku, json_extract_string(img, '$.product_name') AS product_name, json_extract_string(img, '$.category') AS category, TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price, json_extract_string(img, '$.product_status') AS product_status
  FROM (SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked_products WHERE rn = 1 AND operation <> 'DELETE')
),
ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
typed_orders AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id, json_extract_string(img, '$.order_status') AS order_status, TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS total_amount
  FROM (SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked_orders WHERE rn = 1 AND operation <> 'DELETE')
),
ranked_order_items AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items')
),
typed_order_items AS (
  SELECT TRY_CAST(json_extract_string(img, '$.order_item_id') AS BIGINT) AS order_item_id, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id, TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id, TRY_CAST(json_extract_string(img, '$.quantity') AS INTEGER) AS quantity, TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price, TRY_CAST(regexp_extract(img, '"line_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS line_amount
  FROM (SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked_order_items WHERE rn = 1 AND operation <> 'DELETE')
),
ranked_payment_attempts AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts')
),
typed_payment_attempts AS (
  SELECT TRY_CAST(json_extract_string(img, '$.payment_attempt_id') AS BIGINT) AS payment_attempt_id, TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id, json_extract_string(img, '$.payment_status') AS payment_status, json_extract_string(img, '$.gateway_transaction_id') AS gateway_transaction_id, TRY_CAST(regexp_extract(img, '"amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS amount
  FROM (SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
        FROM ranked_payment_attempts WHERE rn = 1 AND operation <> 'DELETE')
),
changes AS (
  SELECT sequence_number,
         CASE WHEN json_valid(before_image) THEN json_extract_string(before_image, '$.order_status') END AS old_status,
         CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS new_status
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders' AND operation = 'UPDATE')
),
statuses AS (SELECT from_status AS s FROM status_workflow UNION SELECT to_status FROM status_workflow),
rules AS (
  SELECT 'duplicate_key' AS rule_name, 'customers' AS table_name, 'customer_id' AS column_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_failed FROM (SELECT customer_id, count(*) AS n FROM typed_customers GROUP BY customer_id)
  UNION ALL SELECT 'not_null', 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM typed_customers
  UNION ALL SELECT 'not_null', 'customers', 'email', count(*) FILTER (WHERE email IS NULL) FROM typed_customers
  UNION ALL SELECT 'not_null', 'customers', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM typed_customers
  UNION ALL SELECT 'not_null', 'customers', 'customer_status', count(*) FILTER (WHERE customer_status IS NULL) FROM typed_customers
  UNION ALL SELECT 'duplicate_key' AS rule_name, 'products' AS table_name, 'product_id' AS column_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_failed FROM (SELECT product_id, count(*) AS n FROM typed_products GROUP BY product_id)
  UNION ALL SELECT 'not_null', 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM typed_products
  UNION ALL SELECT 'not_null', 'products', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM typed_products
  UNION ALL SELECT 'not_null', 'products', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM typed_products
  UNION ALL SELECT 'not_null', 'products', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM typed_products
  UNION ALL SELECT 'not_null', 'products', 'product_status', count(*) FILTER (WHERE product_status IS NULL) FROM typed_products
  UNION ALL SELECT 'negative_amount', 'products', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM typed_products
  UNION ALL SELECT 'duplicate_key' AS rule_name, 'orders' AS table_name, 'order_id' AS column_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_failed FROM (SELECT order_id, count(*) AS n FROM typed_orders GROUP BY order_id)
  UNION ALL SELECT 'not_null', 'orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM typed_orders
  UNION ALL SELECT 'not_null', 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM typed_orders
  UNION ALL SELECT 'not_null', 'orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM typed_orders
  UNION ALL SELECT 'not_null', 'orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM typed_orders
  UNION ALL SELECT 'negative_amount', 'orders', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM typed_orders
  UNION ALL SELECT 'duplicate_key' AS rule_name, 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_failed FROM (SELECT order_item_id, count(*) AS n FROM typed_order_items GROUP BY order_item_id)
  UNION ALL SELECT 'not_null', 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM typed_order_items
  UNION ALL SELECT 'not_null', 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM typed_order_items
  UNION ALL SELECT 'not_null', 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM typed_order_items
  UNION ALL SELECT 'not_null', 'order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM typed_order_items
  UNION ALL SELECT 'not_null', 'order_items', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM typed_order_items
  UNION ALL SELECT 'not_null', 'order_items', 'line_amount', count(*) FILTER (WHERE line_amount IS NULL) FROM typed_order_items
  UNION ALL SELECT 'negative_amount', 'order_items', 'unit_price', count(*) FILTER (WHERE unit_price < 0) FROM typed_order_items
  UNION ALL SELECT 'negative_amount', 'order_items', 'line_amount', count(*) FILTER (WHERE line_amount < 0) FROM typed_order_items
  UNION ALL SELECT 'duplicate_key' AS rule_name, 'payment_attempts' AS table_name, 'payment_attempt_id' AS column_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS n_failed FROM (SELECT payment_attempt_id, count(*) AS n FROM typed_payment_attempts GROUP BY payment_attempt_id)
  UNION ALL SELECT 'not_null', 'payment_attempts', 'payment_attempt_id', count(*) FILTER (WHERE payment_attempt_id IS NULL) FROM typed_payment_attempts
  UNION ALL SELECT 'not_null', 'payment_attempts', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM typed_payment_attempts
  UNION ALL SELECT 'not_null', 'payment_attempts', 'payment_status', count(*) FILTER (WHERE payment_status IS NULL) FROM typed_payment_attempts
  UNION ALL SELECT 'not_null', 'payment_attempts', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM typed_payment_attempts
  UNION ALL SELECT 'negative_amount', 'payment_attempts', 'amount', count(*) FILTER (WHERE amount < 0) FROM typed_payment_attempts
  UNION ALL SELECT 'orphan', 'orders', 'customer_id', count(*) FROM typed_orders x WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM typed_customers y WHERE y.customer_id = x.customer_id)
  UNION ALL SELECT 'orphan', 'order_items', 'order_id', count(*) FROM typed_order_items x WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM typed_orders y WHERE y.order_id = x.order_id)
  UNION ALL SELECT 'orphan', 'order_items', 'product_id', count(*) FROM typed_order_items x WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM typed_products y WHERE y.product_id = x.product_id)
  UNION ALL SELECT 'orphan', 'payment_attempts', 'order_id', count(*) FROM typed_payment_attempts x WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM typed_orders y WHERE y.order_id = x.order_id)
  UNION ALL SELECT 'order_total', 'orders', 'total_amount', count(*) FROM typed_orders o
  JOIN (SELECT order_id, sum(line_amount) AS calc FROM typed_order_items WHERE order_id IS NOT NULL GROUP BY order_id) t
  ON t.order_id = o.order_id WHERE o.total_amount IS NOT NULL AND o.total_amount <> t.calc
  UNION ALL SELECT 'illegal_transition', 'orders', 'order_status', count(*) FROM changes c
  WHERE old_status IS NOT NULL
    AND (old_status NOT IN (SELECT s FROM statuses) OR new_status IS NULL OR new_status = old_status
         OR NOT EXISTS (SELECT 1 FROM status_workflow w WHERE w.from_status = c.old_status AND w.to_status = c.new_status))
)
SELECT rule_name, table_name, column_name, CAST(n_failed AS BIGINT) AS n_failed, n_failed = 0 AS passed FROM rules
) WHERE NOT passed) AS published
FROM (-- The eleven published datasets with their metadata and row counts.
WITH ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers')
),
ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products')
),
ranked_orders AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
),
ranked_order_items AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items')
),
ranked_payment_attempts AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts')
),
hist_customers AS (
  WITH events AS (
    SELECT DISTINCT primary_key, sequence_number, operation, event_timestamp,
           CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
                THEN after_image END AS img
    FROM cdc_events
    WHERE table_name = 'customers' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
  ),
  parsed AS (
    SELECT primary_key, sequence_number, operation, event_timestamp,
           TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
           json_extract_string(img, '$.email') AS email,
           json_extract_string(img, '$.first_name') AS first_name,
           json_extract_string(img, '$.last_name') AS last_name,
           json_extract_string(img, '$.phone') AS phone,
           json_extract_string(img, '$.customer_status') AS customer_status
    FROM events
  ),
  walked AS (
    SELECT *,
           max(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t,
           lag(operation) OVER w AS prev_op,
           lag(email) OVER w AS prev_email,
           lag(first_name) OVER w AS prev_first_name,
           lag(last_name) OVER w AS prev_last_name,
           lag(phone) OVER w AS prev_phone,
           lag(customer_status) OVER w AS prev_customer_status
    FROM parsed
    WINDOW w AS (PARTITION BY primary_key ORDER BY sequence_number)
  ),
  bounds AS (
    SELECT *,
           operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (email IS NOT DISTINCT FROM prev_email AND first_name IS NOT DISTINCT FROM prev_first_name AND last_name IS NOT DISTINCT FROM prev_last_name AND phone IS NOT DISTINCT FROM prev_phone AND customer_status IS NOT DISTINCT FROM prev_customer_status)) AS opens
    FROM walked
    WHERE (operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (email IS NOT DISTINCT FROM prev_email AND first_name IS NOT DISTINCT FROM prev_first_name AND last_name IS NOT DISTINCT FROM prev_last_name AND phone IS NOT DISTINCT FROM prev_phone AND customer_status IS NOT DISTINCT FROM prev_customer_status)))
       OR (operation = 'DELETE' AND prev_op IS NOT NULL AND prev_op <> 'DELETE')
  ),
  versions AS (
    SELECT *, lead(t) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS t_end FROM bounds
  )
  SELECT customer_id, email, first_name, last_name, phone, customer_status, t AS effective_from, t_end AS effective_to, t_end IS NULL AS is_current
  FROM versions WHERE opens
),
hist_products AS (
  WITH events AS (
    SELECT DISTINCT primary_key, sequence_number, operation, event_timestamp,
           CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
                THEN after_image END AS img
    FROM cdc_events
    WHERE table_name = 'products' AND operation IN ('INSERT', 'UPDATE', 'DELETE')
  ),
  parsed AS (
    SELECT primary_key, sequence_number, operation, event_timestamp,
           TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
           json_extract_string(img, '$.sku') AS sku,
           json_extract_string(img, '$.product_name') AS product_name,
           json_extract_string(img, '$.category') AS category,
           TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
           json_extract_string(img, '$.product_status') AS product_status
    FROM events
  ),
  walked AS (
    SELECT *,
           max(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t,
           lag(operation) OVER w AS prev_op,
           lag(sku) OVER w AS prev_sku,
           lag(product_name) OVER w AS prev_product_name,
           lag(category) OVER w AS prev_category,
           lag(unit_price) OVER w AS prev_unit_price,
           lag(product_status) OVER w AS prev_product_status
    FROM parsed
    WINDOW w AS (PARTITION BY primary_key ORDER BY sequence_number)
  ),
  bounds AS (
    SELECT *,
           operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (sku IS NOT DISTINCT FROM prev_sku AND product_name IS NOT DISTINCT FROM prev_product_name AND category IS NOT DISTINCT FROM prev_category AND unit_price IS NOT DISTINCT FROM prev_unit_price AND product_status IS NOT DISTINCT FROM prev_product_status)) AS opens
    FROM walked
    WHERE (operation <> 'DELETE' AND (prev_op IS NULL OR prev_op = 'DELETE' OR NOT (sku IS NOT DISTINCT FROM prev_sku AND product_name IS NOT DISTINCT FROM prev_product_name AND category IS NOT DISTINCT FROM prev_category AND unit_price IS NOT DISTINCT FROM prev_unit_price AND product_status IS NOT DISTINCT FROM prev_product_status)))
       OR (operation = 'DELETE' AND prev_op IS NOT NULL AND prev_op <> 'DELETE')
  ),
  versions AS (
    SELECT *, lead(t) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS t_end FROM bounds
  )
  SELECT product_id, sku, product_name, category, unit_price, product_status, t AS effective_from, t_end AS effective_to, t_end IS NULL AS is_current
  FROM versions WHERE opens
)
SELECT 'bronze.cdc_events' AS name, 'bronze' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Append-only log of every captured row change' AS description, (SELECT count(*) FROM cdc_events) AS row_count
UNION ALL
SELECT 'silver.customers' AS name, 'silver' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Latest live state of every customer' AS description, (SELECT count(*) FROM ranked_customers WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'silver.products' AS name, 'silver' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Latest live state of every product' AS description, (SELECT count(*) FROM ranked_products WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'silver.orders' AS name, 'silver' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Latest live state of every order' AS description, (SELECT count(*) FROM ranked_orders WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'silver.order_items' AS name, 'silver' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Latest live state of every order line' AS description, (SELECT count(*) FROM ranked_order_items WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'silver.payment_attempts' AS name, 'silver' AS layer, 'data-engineering' AS data_owner, '5 minutes' AS refresh_frequency, 'Latest live state of every payment attempt' AS description, (SELECT count(*) FROM ranked_payment_attempts WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'warehouse.dim_customer' AS name, 'warehouse' AS layer, 'analytics' AS data_owner, '5 minutes' AS refresh_frequency, 'Customer dimension with full SCD Type 2 history' AS description, (SELECT count(*) FROM hist_customers) AS row_count
UNION ALL
SELECT 'warehouse.dim_product' AS name, 'warehouse' AS layer, 'analytics' AS data_owner, '5 minutes' AS refresh_frequency, 'Product dimension with full SCD Type 2 history' AS description, (SELECT count(*) FROM hist_products) AS row_count
UNION ALL
SELECT 'warehouse.fact_orders' AS name, 'warehouse' AS layer, 'analytics' AS data_owner, '5 minutes' AS refresh_frequency, 'One row per live order' AS description, (SELECT count(*) FROM ranked_orders WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'warehouse.fact_order_items' AS name, 'warehouse' AS layer, 'analytics' AS data_owner, '5 minutes' AS refresh_frequency, 'One row per live order line' AS description, (SELECT count(*) FROM ranked_order_items WHERE rn = 1 AND operation <> 'DELETE') AS row_count
UNION ALL
SELECT 'warehouse.fact_payment_attempts' AS name, 'warehouse' AS layer, 'analytics' AS data_owner, '5 minutes' AS refresh_frequency, 'One row per live payment attempt' AS description, (SELECT count(*) FROM ranked_payment_attempts WHERE rn = 1 AND operation <> 'DELETE') AS row_count
) AS d
