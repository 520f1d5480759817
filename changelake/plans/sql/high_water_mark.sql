-- Highest log position; zero for an empty log.
SELECT CAST(coalesce(max(sequence_number), 0) AS BIGINT) AS high_water_mark FROM cdc_events
