-- Per UTC day and status, the orders that first reached the status.
WITH events AS (
  SELECT DISTINCT primary_key, sequence_number, event_timestamp,
         CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS s
  FROM cdc_events WHERE table_name = 'orders'
),
firsts AS (
  SELECT primary_key, s, arg_min(event_timestamp, sequence_number) AS t
  FROM events WHERE s IS NOT NULL GROUP BY ALL
)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS event_date, s AS order_status, count(*) AS n_orders
FROM firsts GROUP BY ALL
