-- Revenue of each closed month when its books were closed, and now.
WITH events AS (
  SELECT DISTINCT primary_key, sequence_number, event_timestamp,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM cdc_events WHERE table_name = 'orders'
),
valued AS (
  SELECT *, date_trunc('month', first_value(event_timestamp) OVER (PARTITION BY primary_key ORDER BY sequence_number))::DATE AS month,
         coalesce(CASE WHEN json_extract_string(img, '$.order_status') IN ('PAID', 'SHIPPED', 'DELIVERED')
           THEN TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) END, 0) AS amount
  FROM events
),
orders AS (
  SELECT primary_key, month, max_by(amount, sequence_number) AS v,
         max_by(amount, sequence_number) FILTER (WHERE event_timestamp < month + INTERVAL 1 MONTH) AS c
  FROM valued GROUP BY 1, 2
)
SELECT month, CAST(sum(c) AS DECIMAL(28,2)) AS closed_revenue,
       CAST(sum(CASE WHEN c = 0 THEN v ELSE 0 END) AS DECIMAL(28,2)) AS added,
       CAST(sum(CASE WHEN v = 0 THEN c ELSE 0 END) AS DECIMAL(28,2)) AS removed,
       CAST(sum(CASE WHEN c <> 0 AND v <> 0 THEN v - c ELSE 0 END) AS DECIMAL(28,2)) AS repriced,
       CAST(sum(v) AS DECIMAL(28,2)) AS current_revenue, count(*) FILTER (WHERE c <> v) AS n_changed
FROM orders WHERE month + INTERVAL 1 MONTH <= (SELECT max(event_timestamp) FROM cdc_events)
GROUP BY 1
