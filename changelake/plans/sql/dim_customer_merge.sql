-- dim_customer merged with the latest customers at 2024-06-24 00:00 UTC.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers')
),
live AS (
  SELECT sequence_number,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
),
typed AS (
  SELECT sequence_number,
         TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
         json_extract_string(img, '$.email') AS email,
         json_extract_string(img, '$.first_name') AS first_name,
         json_extract_string(img, '$.last_name') AS last_name,
         json_extract_string(img, '$.phone') AS phone,
         json_extract_string(img, '$.customer_status') AS customer_status
  FROM live
),
incoming AS (
  SELECT customer_id, email, first_name, last_name, phone, customer_status FROM typed WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sequence_number DESC) = 1
),
existing AS (SELECT DISTINCT * FROM dim_customer_prior),
current AS (SELECT * FROM existing WHERE is_current),
run AS (SELECT TIMESTAMPTZ '2024-06-24 00:00:00+00' AS t)
SELECT * FROM existing WHERE NOT is_current
UNION ALL
SELECT c.customer_id, c.email, c.first_name, c.last_name, c.phone, c.customer_status, c.effective_from,
       CASE WHEN EXISTS (SELECT 1 FROM incoming n WHERE c.customer_id IS NOT DISTINCT FROM n.customer_id AND c.email IS NOT DISTINCT FROM n.email AND c.first_name IS NOT DISTINCT FROM n.first_name AND c.last_name IS NOT DISTINCT FROM n.last_name AND c.phone IS NOT DISTINCT FROM n.phone AND c.customer_status IS NOT DISTINCT FROM n.customer_status) THEN NULL ELSE (SELECT t FROM run) END,
       EXISTS (SELECT 1 FROM incoming n WHERE c.customer_id IS NOT DISTINCT FROM n.customer_id AND c.email IS NOT DISTINCT FROM n.email AND c.first_name IS NOT DISTINCT FROM n.first_name AND c.last_name IS NOT DISTINCT FROM n.last_name AND c.phone IS NOT DISTINCT FROM n.phone AND c.customer_status IS NOT DISTINCT FROM n.customer_status)
FROM current c
UNION ALL
SELECT n.customer_id, n.email, n.first_name, n.last_name, n.phone, n.customer_status, (SELECT t FROM run), NULL, true
FROM incoming n WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.customer_id IS NOT DISTINCT FROM n.customer_id AND c.email IS NOT DISTINCT FROM n.email AND c.first_name IS NOT DISTINCT FROM n.first_name AND c.last_name IS NOT DISTINCT FROM n.last_name AND c.phone IS NOT DISTINCT FROM n.phone AND c.customer_status IS NOT DISTINCT FROM n.customer_status)
