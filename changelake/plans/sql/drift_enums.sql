-- Status values the enum contract does not allow.
WITH checked AS (
  SELECT DISTINCT sequence_number, table_name, after_image FROM cdc_events
  WHERE operation IN ('INSERT', 'UPDATE') AND table_name IN (SELECT table_name FROM schema_contract)
    AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
),
cols AS (SELECT DISTINCT column_name FROM enum_contract),
vals AS (
  SELECT c.sequence_number, k.column_name, json_extract_string(c.after_image, '$.' || k.column_name) AS value
  FROM checked c JOIN cols k ON list_contains(json_keys(c.after_image), k.column_name)
)
SELECT column_name, value, count(*) AS n_events, min(sequence_number) AS first_sequence
FROM vals v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM enum_contract e WHERE e.column_name = v.column_name AND e.allowed_value = v.value)
GROUP BY ALL
