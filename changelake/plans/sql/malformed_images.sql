-- Events whose before or after image is non-NULL and not one JSON object.
WITH events AS (SELECT DISTINCT sequence_number, table_name, before_image, after_image FROM cdc_events),
images AS (
  SELECT sequence_number, table_name, 'before' AS image, before_image AS text FROM events
  UNION ALL
  SELECT sequence_number, table_name, 'after', after_image FROM events
)
SELECT sequence_number, table_name, image FROM images
WHERE text IS NOT NULL
  AND NOT coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false)
