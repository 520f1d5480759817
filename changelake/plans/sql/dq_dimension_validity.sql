-- Broken validity in the stored SCD2 dimensions (pairwise check, for small tables).
SELECT 'dim_customer_prior' AS dimension, customer_id AS key_id, issue, n_rows FROM (
  WITH d AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM dim_customer_prior)),
  valid AS (SELECT * FROM d WHERE effective_to IS NULL OR effective_to > effective_from),
  per_key AS (
    SELECT customer_id,
           count(*) FILTER (WHERE is_current) AS MULTIPLE_CURRENT,
           count(*) FILTER (WHERE effective_to IS NOT NULL AND effective_to <= effective_from) AS BAD_RANGE,
           count(*) FILTER (WHERE is_current <> (effective_to IS NULL)) AS CURRENT_FLAG
    FROM d GROUP BY customer_id
  ),
  overlap AS (
    SELECT a.customer_id, count(DISTINCT a.id) AS n FROM valid a JOIN valid b
      ON a.customer_id = b.customer_id AND a.id <> b.id
     AND a.effective_from < coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
     AND b.effective_from < coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
    GROUP BY a.customer_id
  )
  SELECT customer_id, 'MULTIPLE_CURRENT' AS issue, MULTIPLE_CURRENT AS n_rows FROM per_key WHERE MULTIPLE_CURRENT > 1
  UNION ALL SELECT customer_id, 'BAD_RANGE', BAD_RANGE FROM per_key WHERE BAD_RANGE > 0
  UNION ALL SELECT customer_id, 'CURRENT_FLAG', CURRENT_FLAG FROM per_key WHERE CURRENT_FLAG > 0
  UNION ALL SELECT customer_id, 'OVERLAP', n FROM overlap
)
UNION ALL
SELECT 'dim_product_prior' AS dimension, product_id AS key_id, issue, n_rows FROM (
  WITH d AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM dim_product_prior)),
  valid AS (SELECT * FROM d WHERE effective_to IS NULL OR effective_to > effective_from),
  per_key AS (
    SELECT product_id,
           count(*) FILTER (WHERE is_current) AS MULTIPLE_CURRENT,
           count(*) FILTER (WHERE effective_to IS NOT NULL AND effective_to <= effective_from) AS BAD_RANGE,
           count(*) FILTER (WHERE is_current <> (effective_to IS NULL)) AS CURRENT_FLAG
    FROM d GROUP BY product_id
  ),
  overlap AS (
    SELECT a.product_id, count(DISTINCT a.id) AS n FROM valid a JOIN valid b
      ON a.product_id = b.product_id AND a.id <> b.id
     AND a.effective_from < coalesce(b.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
     AND b.effective_from < coalesce(a.effective_to, TIMESTAMPTZ '9999-12-31 00:00:00+00')
    GROUP BY a.product_id
  )
  SELECT product_id, 'MULTIPLE_CURRENT' AS issue, MULTIPLE_CURRENT AS n_rows FROM per_key WHERE MULTIPLE_CURRENT > 1
  UNION ALL SELECT product_id, 'BAD_RANGE', BAD_RANGE FROM per_key WHERE BAD_RANGE > 0
  UNION ALL SELECT product_id, 'CURRENT_FLAG', CURRENT_FLAG FROM per_key WHERE CURRENT_FLAG > 0
  UNION ALL SELECT product_id, 'OVERLAP', n FROM overlap
)
