-- Customer SCD2 history rebuilt from the change log.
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
