-- Events whose commit time runs backwards against earlier positions of the same row.
WITH events AS (SELECT DISTINCT table_name, primary_key, sequence_number, event_timestamp FROM cdc_events),
scanned AS (
  SELECT *, max(event_timestamp) OVER (PARTITION BY table_name, primary_key ORDER BY sequence_number
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM events
)
SELECT table_name, primary_key, sequence_number, event_timestamp, prior_max
FROM scanned WHERE event_timestamp < prior_max
