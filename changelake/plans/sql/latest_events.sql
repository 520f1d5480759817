-- Winning event of every live row key of every table.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events)
)
SELECT table_name, primary_key, sequence_number, operation, event_timestamp
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
