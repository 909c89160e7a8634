-- uses: silver_customers, silver_products
SELECT 'silver_customers' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value, count(*) AS row_count
FROM silver_customers WHERE starts_with(cst_firstname, ' ') OR ends_with(cst_firstname, ' ') GROUP BY 3
UNION ALL
SELECT 'silver_customers', 'cst_lastname', cst_lastname, count(*)
FROM silver_customers WHERE starts_with(cst_lastname, ' ') OR ends_with(cst_lastname, ' ') GROUP BY 3
UNION ALL
SELECT 'silver_products', 'prd_key', prd_key, count(*)
FROM silver_products WHERE starts_with(prd_key, ' ') OR ends_with(prd_key, ' ') GROUP BY 3
UNION ALL
SELECT 'silver_products', 'prd_nm', prd_nm, count(*)
FROM silver_products WHERE starts_with(prd_nm, ' ') OR ends_with(prd_nm, ' ') GROUP BY 3
UNION ALL
SELECT 'erp_px_cat_g1v2', 'cat', cat, count(*)
FROM erp_px_cat_g1v2 WHERE starts_with(cat, ' ') OR ends_with(cat, ' ') GROUP BY 3
