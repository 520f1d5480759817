-- Live customers per status at each month end.
WITH cutoffs AS (
  SELECT unnest([TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-03-01 00:00:00+00',
                 TIMESTAMPTZ '2024-04-01 00:00:00+00', TIMESTAMPTZ '2024-05-01 00:00:00+00',
                 TIMESTAMPTZ '2024-06-01 00:00:00+00', TIMESTAMPTZ '2024-07-01 00:00:00+00']) AS c
),
events AS (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'customers'),
ranked AS (
  SELECT c, e.*, row_number() OVER (PARTITION BY c, primary_key ORDER BY sequence_number DESC) AS rn
  FROM cutoffs JOIN events e ON e.event_timestamp < c
)
SELECT CAST((c AT TIME ZONE 'UTC') - INTERVAL 1 DAY AS DATE) AS month_end,
       CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT'
            THEN json_extract_string(after_image, '$.customer_status') END AS customer_status,
       count(*) AS n_customers
FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
GROUP BY ALL
