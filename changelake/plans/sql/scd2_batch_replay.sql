-- Daily full-snapshot merges of customers, replayed run by run from an empty dimension.
WITH runs AS (
  SELECT r FROM generate_series(TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-06-24 00:00:00', INTERVAL 1 DAY) g(r)
),
events AS (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers'),
seen AS (
  SELECT r, e.*, row_number() OVER (PARTITION BY r, primary_key ORDER BY sequence_number DESC) AS rn
  FROM runs JOIN events e ON (e.event_timestamp AT TIME ZONE 'UTC') < r
),
live AS (
  SELECT r, sequence_number,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM seen WHERE rn = 1 AND operation <> 'DELETE'
),
typed AS (
  SELECT r, sequence_number,
         TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(img, '$.email') AS email,
         json_extract_string(img, '$.first_name') AS first_name,
         json_extract_string(img, '$.last_name') AS last_name,
         json_extract_string(img, '$.phone') AS phone,
         json_extract_string(img, '$.customer_status') AS customer_status
  FROM live
),
incoming AS (
  SELECT r, customer_id, email, first_name, last_name, phone, customer_status FROM typed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r, customer_id ORDER BY sequence_number DESC) = 1
),
walked AS (
  SELECT *, lag(r) OVER w AS prev_r, lag(email) OVER w AS prev_email, lag(first_name) OVER w AS prev_first_name, lag(last_name) OVER w AS prev_last_name, lag(phone) OVER w AS prev_phone, lag(customer_status) OVER w AS prev_customer_status
  FROM incoming WINDOW w AS (PARTITION BY customer_id ORDER BY r)
),
streaks AS (
  SELECT *, sum(CASE WHEN prev_r IS NULL OR prev_r <> r - INTERVAL 1 DAY OR NOT (email IS NOT DISTINCT FROM prev_email AND first_name IS NOT DISTINCT FROM prev_first_name AND last_name IS NOT DISTINCT FROM prev_last_name AND phone IS NOT DISTINCT FROM prev_phone AND customer_status IS NOT DISTINCT FROM prev_customer_status) THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM walked
),
versions AS (
  SELECT customer_id, streak, min(r) AS first_r, max(r) AS last_r,
         arg_min(email, r) AS email, arg_min(first_name, r) AS first_name, arg_min(last_name, r) AS last_name, arg_min(phone, r) AS phone, arg_min(customer_status, r) AS customer_status
  FROM streaks GROUP BY customer_id, streak
)
SELECT customer_id, email, first_name, last_name, phone, customer_status, first_r AS effective_from,
       CASE WHEN last_r < TIMESTAMP '2024-06-24 00:00:00' THEN last_r + INTERVAL 1 DAY END AS effective_to,
       last_r = TIMESTAMP '2024-06-24 00:00:00' AS is_current
FROM versions
