-- Events of unfinished orders that waited more than 72 hours for the order's next event.
WITH events AS (
  SELECT DISTINCT sequence_number, primary_key, event_timestamp,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN json_extract_string(after_image, '$.order_status') END AS order_status
  FROM cdc_events WHERE table_name = 'orders'
),
waits AS (
  SELECT *, lead(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS resolved_at FROM events
)
SELECT primary_key, sequence_number, order_status, event_timestamp AS waiting_since, resolved_at
FROM waits
WHERE order_status IN ('CREATED', 'PAID', 'SHIPPED')
  AND coalesce(resolved_at, (SELECT max(event_timestamp) FROM cdc_events)) - event_timestamp > INTERVAL 72 HOURS
