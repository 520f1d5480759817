-- Row keys whose latest change is a delete.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events)
)
SELECT table_name, primary_key, event_timestamp AS deleted_at, sequence_number
FROM ranked WHERE rn = 1 AND operation = 'DELETE'
