-- Customers by the month of their first order, and their orders in later months.
WITH events AS (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn,
         date_trunc('month', first_value(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number))::DATE AS month
  FROM events
),
live AS (
  SELECT month, CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
),
orders AS (
  SELECT month, TRY_CAST(json_extract_string(img, '$.customer_id') AS BIGINT) AS customer_id,
         TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS total_amount
  FROM live WHERE json_extract_string(img, '$.order_status') IS DISTINCT FROM 'CANCELLED'
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM orders WHERE customer_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
