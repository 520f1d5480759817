-- Per day of first attempt, how live payment attempts ended.
WITH events AS (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'payment_attempts'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn,
         first_value(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS first_at
  FROM events
),
live AS (
  SELECT first_at,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT'
              THEN json_extract_string(after_image, '$.payment_status') END AS s
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
)
SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS attempt_date, count(*) AS n_attempts,
       count(*) FILTER (WHERE s = 'SUCCESS') AS n_success,
       count(*) FILTER (WHERE s = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE s = 'PENDING') AS n_pending,
       count(*) FILTER (WHERE s = 'SUCCESS') / count(*) AS success_rate
FROM live GROUP BY 1
