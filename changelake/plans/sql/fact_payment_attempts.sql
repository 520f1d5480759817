-- Fact table of payment attempts: latest live rows.
WITH ranked_payment_attempts AS (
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
)
SELECT * FROM typed_payment_attempts
