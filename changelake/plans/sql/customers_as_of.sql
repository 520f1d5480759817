-- Latest live customers at 2024-04-01 00:00 UTC (inclusive).
WITH ranked_customers AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers' AND event_timestamp <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
),
live_customers AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked_customers WHERE rn = 1 AND operation <> 'DELETE'
),
typed_customers AS (
  SELECT TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(img, '$.email') AS email,
       json_extract_string(img, '$.first_name') AS first_name,
       json_extract_string(img, '$.last_name') AS last_name,
       json_extract_string(img, '$.phone') AS phone,
       json_extract_string(img, '$.customer_status') AS customer_status
  FROM live_customers
)
SELECT * FROM typed_customers
