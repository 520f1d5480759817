-- Distinct events per table, operation and UTC day.
SELECT table_name, operation, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n_events
FROM (SELECT DISTINCT * FROM cdc_events) GROUP BY ALL
