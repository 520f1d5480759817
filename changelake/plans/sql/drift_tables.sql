-- Contract tables without change events.
SELECT DISTINCT table_name FROM schema_contract
WHERE table_name NOT IN (SELECT DISTINCT table_name FROM cdc_events)
