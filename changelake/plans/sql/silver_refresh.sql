-- Rows of the five rebuilt latest-state tables.
SELECT 'customers' AS table_name, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows
UNION ALL
SELECT 'orders' AS table_name, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'order_items')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows
UNION ALL
SELECT 'payment_attempts' AS table_name, (SELECT count(*) FROM (
    SELECT operation, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
    FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts')
  ) WHERE rn = 1 AND operation <> 'DELETE') AS n_rows
