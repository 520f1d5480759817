-- Live orders per status and their exact value, from the change log.
WITH events AS (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'orders'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn FROM events
),
live AS (
  SELECT CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
)
SELECT json_extract_string(img, '$.order_status') AS order_status,
       count(*) AS n_orders,
       CAST(sum(TRY_CAST(regexp_extract(img, '"total_amount"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_amount
FROM live GROUP BY 1
