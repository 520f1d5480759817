-- Per order key, when it first entered each workflow stage.
WITH events AS (
  SELECT DISTINCT primary_key, sequence_number, event_timestamp,
         CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS s
  FROM cdc_events WHERE table_name = 'orders'
)
SELECT primary_key,
       arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'CREATED') AS created_at,
       arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'PAID') AS paid_at,
       arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'SHIPPED') AS shipped_at,
       arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'DELIVERED') AS delivered_at,
       arg_min(event_timestamp, sequence_number) FILTER (WHERE s = 'CANCELLED') AS cancelled_at
FROM events GROUP BY primary_key
