-- Distinct events per table and whole UTC hour.
SELECT table_name,
       time_bucket(INTERVAL 1 HOUR, event_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(DISTINCT sequence_number) AS n_events
FROM cdc_events GROUP BY ALL
