-- Contract columns whose values arrive as another JSON type, with a sample.
WITH checked AS (
  SELECT DISTINCT sequence_number, table_name, primary_key, after_image AS img FROM cdc_events
  WHERE operation IN ('INSERT', 'UPDATE') AND table_name IN (SELECT table_name FROM schema_contract)
    AND json_valid(after_image) AND json_type(after_image) = 'OBJECT'
),
cells AS (
  SELECT c.sequence_number, c.table_name, c.primary_key, s.column_name, s.type_name,
         list_contains(json_keys(c.img), s.column_name) AS present,
         json_type(c.img, '$.' || s.column_name) AS kind,
         json_extract_string(c.img, '$.' || s.column_name) AS text,
         regexp_extract(c.img, '"' || s.column_name || '"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS raw_number
  FROM checked c JOIN schema_contract s ON s.table_name = c.table_name
),
typed AS (
  SELECT *,
         present AND kind IS NOT NULL AND kind <> 'NULL' AND NOT (
           CASE WHEN type_name IN ('bigint', 'integer') THEN kind IN ('UBIGINT', 'BIGINT')
                WHEN type_name LIKE 'decimal%' THEN kind IN ('UBIGINT', 'BIGINT')
                     OR (kind = 'DOUBLE' AND regexp_full_match(raw_number, '-?[0-9]+(\.[0-9]{1,2})?'))
                ELSE kind = 'VARCHAR' END) AS wrong_kind,
         CASE WHEN (table_name, column_name) IN (('customers', 'customer_id'), ('products', 'product_id'),
                   ('orders', 'order_id'), ('order_items', 'order_item_id'), ('payment_attempts', 'payment_attempt_id'))
              THEN coalesce(CAST(TRY_CAST(text AS BIGINT) AS VARCHAR), text) END AS key_text,
         coalesce(CAST(TRY_CAST(text AS BIGINT) AS VARCHAR), text) AS ref_text
  FROM cells
)
SELECT table_name, column_name, count(*) AS n_events, min(sequence_number) AS first_sequence,
       arg_min(text, sequence_number) AS sample
FROM typed WHERE wrong_kind GROUP BY ALL
