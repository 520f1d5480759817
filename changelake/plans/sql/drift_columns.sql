-- Contract columns (audit timestamps aside) missing from checked after images.
WITH checked AS (
  SELECT DISTINCT sequence_number, table_name, after_image FROM cdc_events
  WHERE operation IN ('INSERT', 'UPDATE') AND table_name IN (SELECT table_name FROM schema_contract)
    AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
),
cells AS (
  SELECT c.sequence_number, c.table_name, s.column_name, json_keys(c.after_image) AS keys
  FROM checked c JOIN schema_contract s ON s.table_name = c.table_name
  WHERE s.column_name NOT IN ('created_at', 'updated_at', 'attempt_timestamp')
)
SELECT table_name, column_name, count(*) AS n_events, min(sequence_number) AS first_sequence
FROM cells WHERE NOT list_contains(keys, column_name) GROUP BY ALL
