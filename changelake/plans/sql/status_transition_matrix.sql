-- Order status changes by old and new status.
WITH updates AS (
  SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders' AND operation = 'UPDATE'
)
SELECT CASE WHEN json_valid(before_image) THEN json_extract_string(before_image, '$.order_status') END AS old_status,
       CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS new_status,
       count(*) AS n_events
FROM updates GROUP BY ALL
