-- uses: silver_sales, silver_products
SELECT p.prd_id, p.prd_key AS product_number, p.cat_id, p.prd_start_dt, p.prd_end_dt,
  count(*) AS order_lines,
  CAST(sum(s.sls_sales) AS BIGINT) AS total_sales,
  CAST(sum(s.sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales s
LEFT JOIN silver_products p
  ON s.sls_order_dt IS NOT NULL
 AND upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
GROUP BY 1, 2, 3, 4, 5
