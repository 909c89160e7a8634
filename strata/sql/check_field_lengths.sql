SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value, CAST(length(cst_key) AS INTEGER) AS length, count(*) AS row_count
FROM crm_cust_info WHERE length(cst_key) > 50 GROUP BY cst_key
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value, CAST(length(cst_firstname) AS INTEGER) AS length, count(*) AS row_count
FROM crm_cust_info WHERE length(cst_firstname) > 50 GROUP BY cst_firstname
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value, CAST(length(cst_lastname) AS INTEGER) AS length, count(*) AS row_count
FROM crm_cust_info WHERE length(cst_lastname) > 50 GROUP BY cst_lastname
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, CAST(length(cst_marital_status) AS INTEGER) AS length, count(*) AS row_count
FROM crm_cust_info WHERE length(cst_marital_status) > 50 GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value, CAST(length(cst_gndr) AS INTEGER) AS length, count(*) AS row_count
FROM crm_cust_info WHERE length(cst_gndr) > 50 GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, prd_key AS value, CAST(length(prd_key) AS INTEGER) AS length, count(*) AS row_count
FROM crm_prd_info WHERE length(prd_key) > 50 GROUP BY prd_key
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value, CAST(length(prd_nm) AS INTEGER) AS length, count(*) AS row_count
FROM crm_prd_info WHERE length(prd_nm) > 50 GROUP BY prd_nm
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value, CAST(length(prd_line) AS INTEGER) AS length, count(*) AS row_count
FROM crm_prd_info WHERE length(prd_line) > 50 GROUP BY prd_line
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, sls_ord_num AS value, CAST(length(sls_ord_num) AS INTEGER) AS length, count(*) AS row_count
FROM crm_sales_details WHERE length(sls_ord_num) > 50 GROUP BY sls_ord_num
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, sls_prd_key AS value, CAST(length(sls_prd_key) AS INTEGER) AS length, count(*) AS row_count
FROM crm_sales_details WHERE length(sls_prd_key) > 50 GROUP BY sls_prd_key
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, cid AS value, CAST(length(cid) AS INTEGER) AS length, count(*) AS row_count
FROM erp_cust_az12 WHERE length(cid) > 50 GROUP BY cid
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value, CAST(length(gen) AS INTEGER) AS length, count(*) AS row_count
FROM erp_cust_az12 WHERE length(gen) > 50 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, cid AS value, CAST(length(cid) AS INTEGER) AS length, count(*) AS row_count
FROM erp_loc_a101 WHERE length(cid) > 50 GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value, CAST(length(cntry) AS INTEGER) AS length, count(*) AS row_count
FROM erp_loc_a101 WHERE length(cntry) > 50 GROUP BY cntry
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, id AS value, CAST(length(id) AS INTEGER) AS length, count(*) AS row_count
FROM erp_px_cat_g1v2 WHERE length(id) > 50 GROUP BY id
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value, CAST(length(cat) AS INTEGER) AS length, count(*) AS row_count
FROM erp_px_cat_g1v2 WHERE length(cat) > 50 GROUP BY cat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value, CAST(length(subcat) AS INTEGER) AS length, count(*) AS row_count
FROM erp_px_cat_g1v2 WHERE length(subcat) > 50 GROUP BY subcat
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value, CAST(length(maintenance) AS INTEGER) AS length, count(*) AS row_count
FROM erp_px_cat_g1v2 WHERE length(maintenance) > 50 GROUP BY maintenance
