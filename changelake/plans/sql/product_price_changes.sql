-- Per product key: price moves, range and last price.
WITH events AS (
  SELECT DISTINCT primary_key, sequence_number,
         TRY_CAST(regexp_extract(CASE WHEN json_valid(after_image) THEN after_image END,
                  '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS price
  FROM cdc_events WHERE table_name = 'products' AND operation IN ('INSERT', 'UPDATE')
),
priced AS (
  SELECT *, lag(price) OVER (PARTITION BY primary_key ORDER BY sequence_number) AS prev
  FROM events WHERE price IS NOT NULL
)
SELECT primary_key, count(*) FILTER (WHERE prev IS NOT NULL AND price <> prev) AS n_changes,
       min(price) AS min_price, max(price) AS max_price, arg_max(price, sequence_number) AS last_price
FROM priced GROUP BY primary_key
