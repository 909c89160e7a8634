-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations, silver_categories, dim_customers, dim_products, fact_sales
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS bronze_rows,
  (SELECT count(*) FROM silver_customers) AS silver_rows, (SELECT count(*) FROM dim_customers) AS gold_rows
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products),
  (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales),
  (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics),
  CAST(NULL AS BIGINT)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations),
  CAST(NULL AS BIGINT)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories),
  CAST(NULL AS BIGINT)
