-- The change log with redelivered copies removed.
SELECT DISTINCT sequence_number, table_name, operation, primary_key, before_image, after_image, event_timestamp
FROM cdc_events
