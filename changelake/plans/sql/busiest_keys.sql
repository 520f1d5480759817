-- The twenty row keys with the most distinct events.
WITH counts AS (
  SELECT table_name, primary_key, count(*) AS n_events
  FROM (SELECT DISTINCT * FROM cdc_events) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, table_name COLLATE "C", primary_key COLLATE "C") AS INTEGER) AS rank,
       table_name, primary_key, n_events
FROM counts ORDER BY rank LIMIT 20
