-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations, silver_categories
SELECT 'crm_cust_info' AS table_name, 'loaded' AS status, (SELECT count(*) FROM silver_customers) AS rows_written
UNION ALL SELECT 'crm_prd_info', 'loaded', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_details', 'loaded', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', 'loaded', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', 'loaded', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_px_cat_g1v2', 'loaded', (SELECT count(*) FROM silver_categories)
