-- Contract violations of the bus messages, in the bus's own encoding.
WITH messages AS (
  SELECT split_part(topic, '.', -1) AS table_name, kafka_timestamp,
         json_extract_string(msg_key, '$.*')[1] AS key,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END AS doc
  FROM wal_messages
  WHERE msg_value IS NOT NULL AND split_part(topic, '.', -1) IN (SELECT table_name FROM schema_contract)
),
checked AS (
  SELECT *, doc ->> '$.op' AS op, doc -> '$.after' AS after,
         coalesce(doc ->> '$.op' IN ('c', 'r', 'u', 'd')
                  AND (doc ->> '$.op' = 'd' OR json_type(doc -> '$.after') = 'OBJECT'), false) AS sound
  FROM messages
),
fields AS (
  SELECT m.table_name, m.kafka_timestamp, m.key, s.column_name, s.type_name,
         json_type(m.after, '$.' || s.column_name) AS kind,
         json_extract_string(m.after, '$.' || s.column_name) AS text,
         s.column_name = CASE m.table_name WHEN 'order_items' THEN 'order_item_id'
                         ELSE rtrim(m.table_name, 's') || '_id' END AS is_key
  FROM checked AS m JOIN schema_contract AS s USING (table_name)
  WHERE m.sound AND m.op <> 'd'
),
found AS (
  SELECT table_name, NULL AS column_name, 'MALFORMED' AS violation_type, NULL AS value, kafka_timestamp
  FROM checked WHERE NOT sound
  UNION ALL
  SELECT table_name, column_name, 'COLUMN_MISSING', NULL, kafka_timestamp
  FROM fields WHERE kind IS NULL AND column_name NOT IN ('created_at', 'updated_at', 'attempt_timestamp')
  UNION ALL
  SELECT table_name, column_name, 'NULL_REQUIRED', NULL, kafka_timestamp
  FROM fields
  WHERE kind = 'NULL' AND column_name NOT IN
        ('created_at', 'updated_at', 'attempt_timestamp', 'last_name', 'phone', 'category', 'gateway_transaction_id')
  UNION ALL
  SELECT table_name, column_name, 'TYPE_CHANGE', NULL, kafka_timestamp
  FROM fields
  WHERE kind <> 'NULL' AND NOT CASE
    WHEN type_name IN ('bigint', 'integer', 'timestamp') THEN kind IN ('UBIGINT', 'BIGINT')
    WHEN type_name LIKE 'decimal%' THEN kind = 'VARCHAR' AND regexp_full_match(text, '[+-]?[0-9]+([.][0-9]{1,2})?')
    ELSE kind = 'VARCHAR' END
  UNION ALL
  SELECT table_name, column_name, 'ENUM_VALUE', text, kafka_timestamp
  FROM fields AS f
  WHERE kind = 'VARCHAR' AND column_name IN (SELECT column_name FROM enum_contract)
    AND NOT EXISTS (SELECT 1 FROM enum_contract AS e WHERE e.column_name = f.column_name AND e.allowed_value = f.text)
  UNION ALL
  SELECT table_name, column_name, 'KEY_MISMATCH', NULL, kafka_timestamp
  FROM fields WHERE is_key AND kind <> 'NULL' AND text IS DISTINCT FROM key
)
SELECT table_name, column_name, violation_type, value, count(*) AS n_messages, min(kafka_timestamp) AS first_arrival
FROM found
GROUP BY ALL
