-- Order updates whose status change breaks the workflow.
WITH updates AS (
  SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders' AND operation = 'UPDATE'
),
changes AS (
  SELECT sequence_number, primary_key,
         CASE WHEN json_valid(before_image) THEN json_extract_string(before_image, '$.order_status') END AS old_status,
         CASE WHEN json_valid(after_image) THEN json_extract_string(after_image, '$.order_status') END AS new_status
  FROM updates
),
statuses AS (SELECT from_status AS s FROM status_workflow UNION SELECT to_status FROM status_workflow)
SELECT sequence_number, primary_key, old_status, new_status
FROM changes c
WHERE old_status IS NOT NULL
  AND (old_status NOT IN (SELECT s FROM statuses)
       OR new_status IS NULL
       OR new_status = old_status
       OR NOT EXISTS (SELECT 1 FROM status_workflow w WHERE w.from_status = c.old_status AND w.to_status = c.new_status))
