-- uses: product_versions
SELECT
  prd_id,
  prd_key,
  substring(prd_key, 7) AS product_number,
  replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
  CAST(prd_start_dt AS DATE) AS start_date,
  prd_end_dt AS end_date,
  prd_end_dt IS NULL AS is_current,
  CAST(datediff('day', CAST(prd_start_dt AS DATE), prd_end_dt) + 1 AS INTEGER) AS valid_days
FROM product_versions
