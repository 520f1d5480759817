-- Winning event of every live row key over the change log and the bus messages together.
WITH bus_events AS (
  SELECT json_extract_string(msg_value, '$.source.table') AS table_name,
         CAST(json_extract(msg_key, '$.*')[1] AS VARCHAR) AS primary_key,
         CAST(json_extract_string(msg_value, '$.source.lsn') AS BIGINT) AS sequence_number,
         CASE json_extract_string(msg_value, '$.op') WHEN 'd' THEN 'DELETE' WHEN 'u' THEN 'UPDATE' ELSE 'INSERT' END AS operation
  FROM wal_messages WHERE msg_value IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT table_name, primary_key, sequence_number, operation FROM cdc_events UNION ALL SELECT * FROM bus_events)
)
SELECT table_name, primary_key, sequence_number, operation
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
