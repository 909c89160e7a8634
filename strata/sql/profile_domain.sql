-- uses: silver_customers, silver_products, silver_demographics, silver_locations, dim_customers
SELECT 'silver_customers' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS row_count
FROM silver_customers GROUP BY 3
UNION ALL SELECT 'silver_customers', 'cst_gndr', cst_gndr, count(*) FROM silver_customers GROUP BY 3
UNION ALL SELECT 'silver_products', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY 3
UNION ALL SELECT 'silver_demographics', 'gen', gen, count(*) FROM silver_demographics GROUP BY 3
UNION ALL SELECT 'silver_locations', 'cntry', cntry, count(*) FROM silver_locations GROUP BY 3
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, count(*) FROM erp_px_cat_g1v2 GROUP BY 3
UNION ALL SELECT 'dim_customers', 'gender', gender, count(*) FROM dim_customers GROUP BY 3
