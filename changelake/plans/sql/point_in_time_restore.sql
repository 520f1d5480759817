-- Rows and live rows of the seven tables restored as of 2024-04-01 00:00 UTC.
SELECT 'customers' AS dataset, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_current
UNION ALL
SELECT 'products' AS dataset, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_current
UNION ALL
SELECT 'orders' AS dataset, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_current
UNION ALL
SELECT 'order_items' AS dataset, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_current
UNION ALL
SELECT 'payment_attempts' AS dataset, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_current
UNION ALL
SELECT 'dim_customer', count(*), count(*) FILTER (WHERE is_current) FROM (
  WITH events AS (
    SELECT DISTINCT primary_key, sequence_number, operation, event_timestamp,
           CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
                THEN after_image END AS img
    FROM cdc_events
    WHERE table_name = 'customers' AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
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
)
UNION ALL
SELECT 'dim_product', count(*), count(*) FILTER (WHERE is_current) FROM (
  WITH events AS (
    SELECT DISTINCT primary_key, sequence_number, operation, event_timestamp,
           CASE WHEN operation <> 'DELETE' AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
                THEN after_image END AS img
    FROM cdc_events
    WHERE table_name = 'products' AND operation IN ('INSERT', 'UPDATE', 'DELETE') AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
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
