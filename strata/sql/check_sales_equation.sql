SELECT
  sls_sales AS raw_sales,
  sls_quantity AS raw_quantity,
  sls_price AS raw_price,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sales,
  CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
   OR sls_sales < 0 OR sls_quantity < 0 OR sls_price < 0
