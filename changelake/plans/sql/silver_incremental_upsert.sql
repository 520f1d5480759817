-- Latest-state orders after applying the bus messages of orders to the log.
WITH log_events AS (
  SELECT DISTINCT sequence_number, primary_key, operation, after_image FROM cdc_events WHERE table_name = 'orders'
),
bus_events AS (
  SELECT DISTINCT
         CAST(json_extract_string(msg_value, '$.source.lsn') AS BIGINT) AS sequence_number,
         CAST(json_extract(msg_key, '$.*')[1] AS VARCHAR) AS primary_key,
         CASE json_extract_string(msg_value, '$.op') WHEN 'd' THEN 'DELETE' WHEN 'u' THEN 'UPDATE' ELSE 'INSERT' END AS operation,
         CASE WHEN json_type(msg_value, '$.after') = 'OBJECT' THEN CAST(json_extract(msg_value, '$.after') AS VARCHAR) END AS after_image
  FROM wal_messages
  WHERE msg_value IS NOT NULL AND json_extract_string(msg_value, '$.source.table') = 'orders'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT * FROM log_events UNION ALL SELECT * FROM bus_events)
),
live AS (
  SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
)
SELECT TRY_CAST(json_extract_string(img, '$.order_id') AS BIGINT) AS order_id,
       TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(img, '$.order_status') AS order_status,
       TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS total_amount
FROM live
