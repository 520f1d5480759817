-- dim_product merged with the latest products at 2024-06-24 00:00 UTC.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_key ORDER BY sequence_number DESC) AS rn
  FROM (SELECT DISTINCT * FROM cdc_events WHERE table_name = 'products')
),
live AS (
  SELECT sequence_number,
         CASE WHEN json_valid(after_image) AND json_type(after_image) = 'OBJECT' THEN after_image END AS img
  FROM ranked WHERE rn = 1 AND operation <> 'DELETE'
),
typed AS (
  SELECT sequence_number,
         TRY_CAST(json_extract_string(img, '$.product_id') AS BIGINT) AS product_id,
         json_extract_string(img, '$.sku') AS sku,
         json_extract_string(img, '$.product_name') AS product_name,
         json_extract_string(img, '$.category') AS category,
         TRY_CAST(regexp_extract(img, '"unit_price"\s*:\s*"?(-?[0-9]+(\.[0-9]+)?)"?\s*[,}]', 1) AS DECIMAL(18,2)) AS unit_price,
         json_extract_string(img, '$.product_status') AS product_status
  FROM live
),
incoming AS (
  SELECT product_id, sku, product_name, category, unit_price, product_status FROM typed WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sequence_number DESC) = 1
),
existing AS (SELECT DISTINCT * FROM dim_product_prior),
current AS (SELECT * FROM existing WHERE is_current),
run AS (SELECT TIMESTAMPTZ '2024-06-24 00:00:00+00' AS t)
SELECT * FROM existing WHERE NOT is_current
UNION ALL
SELECT c.product_id, c.sku, c.product_name, c.category, c.unit_price, c.product_status, c.effective_from,
       CASE WHEN EXISTS (SELECT 1 FROM incoming n WHERE c.product_id IS NOT DISTINCT FROM n.product_id AND c.sku IS NOT DISTINCT FROM n.sku AND c.product_name IS NOT DISTINCT FROM n.product_name AND c.category IS NOT DISTINCT FROM n.category AND c.unit_price IS NOT DISTINCT FROM n.unit_price AND c.product_status IS NOT DISTINCT FROM n.product_status) THEN NULL ELSE (SELECT t FROM run) END,
       EXISTS (SELECT 1 FROM incoming n WHERE c.product_id IS NOT DISTINCT FROM n.product_id AND c.sku IS NOT DISTINCT FROM n.sku AND c.product_name IS NOT DISTINCT FROM n.product_name AND c.category IS NOT DISTINCT FROM n.category AND c.unit_price IS NOT DISTINCT FROM n.unit_price AND c.product_status IS NOT DISTINCT FROM n.product_status)
FROM current c
UNION ALL
SELECT n.product_id, n.sku, n.product_name, n.category, n.unit_price, n.product_status, (SELECT t FROM run), NULL, true
FROM incoming n WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.product_id IS NOT DISTINCT FROM n.product_id AND c.sku IS NOT DISTINCT FROM n.sku AND c.product_name IS NOT DISTINCT FROM n.product_name AND c.category IS NOT DISTINCT FROM n.category AND c.unit_price IS NOT DISTINCT FROM n.unit_price AND c.product_status IS NOT DISTINCT FROM n.product_status)
