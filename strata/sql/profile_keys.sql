-- uses: silver_locations
SELECT 'crm_sales_details.sls_prd_key' AS source, sls_prd_key AS key_value, count(*) AS row_count
FROM crm_sales_details GROUP BY 2
UNION ALL SELECT 'crm_prd_info.prd_key', prd_key, count(*) FROM crm_prd_info GROUP BY 2
UNION ALL SELECT 'erp_px_cat_g1v2.id', id, count(*) FROM erp_px_cat_g1v2 GROUP BY 2
UNION ALL SELECT 'crm_cust_info.cst_key', cst_key, count(*) FROM crm_cust_info GROUP BY 2
UNION ALL SELECT 'silver_locations.cid', cid, count(*) FROM silver_locations GROUP BY 2
