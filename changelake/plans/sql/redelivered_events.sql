-- Log positions held by more than one row.
SELECT sequence_number, any_value(table_name) AS table_name, count(*) AS copies
FROM cdc_events GROUP BY sequence_number HAVING count(*) > 1
