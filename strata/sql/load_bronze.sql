-- uses: parsed_crm_cust_info, parsed_crm_prd_info, parsed_crm_sales_details, parsed_erp_cust_az12, parsed_erp_loc_a101, parsed_erp_px_cat_g1v2
SELECT 'crm_cust_info' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/cust_info.csv') THEN :batch || '/source_crm/cust_info.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/cust_info.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/cust_info.csv')
       THEN (SELECT count(*) FROM parsed_crm_cust_info WHERE file_name = :batch || '/source_crm/cust_info.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/cust_info.csv')
       THEN (SELECT count(*) FROM parsed_crm_cust_info WHERE file_name = :batch || '/source_crm/cust_info.csv' AND reason IS NOT NULL) END AS rows_rejected
UNION ALL
SELECT 'crm_prd_info' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/prd_info.csv') THEN :batch || '/source_crm/prd_info.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/prd_info.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/prd_info.csv')
       THEN (SELECT count(*) FROM parsed_crm_prd_info WHERE file_name = :batch || '/source_crm/prd_info.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/prd_info.csv')
       THEN (SELECT count(*) FROM parsed_crm_prd_info WHERE file_name = :batch || '/source_crm/prd_info.csv' AND reason IS NOT NULL) END AS rows_rejected
UNION ALL
SELECT 'crm_sales_details' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/sales_details.csv') THEN :batch || '/source_crm/sales_details.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/sales_details.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/sales_details.csv')
       THEN (SELECT count(*) FROM parsed_crm_sales_details WHERE file_name = :batch || '/source_crm/sales_details.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_crm/sales_details.csv')
       THEN (SELECT count(*) FROM parsed_crm_sales_details WHERE file_name = :batch || '/source_crm/sales_details.csv' AND reason IS NOT NULL) END AS rows_rejected
UNION ALL
SELECT 'erp_cust_az12' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv') THEN :batch || '/source_erp/CUST_AZ12.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv')
       THEN (SELECT count(*) FROM parsed_erp_cust_az12 WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv')
       THEN (SELECT count(*) FROM parsed_erp_cust_az12 WHERE file_name = :batch || '/source_erp/CUST_AZ12.csv' AND reason IS NOT NULL) END AS rows_rejected
UNION ALL
SELECT 'erp_loc_a101' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/LOC_A101.csv') THEN :batch || '/source_erp/LOC_A101.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/LOC_A101.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/LOC_A101.csv')
       THEN (SELECT count(*) FROM parsed_erp_loc_a101 WHERE file_name = :batch || '/source_erp/LOC_A101.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/LOC_A101.csv')
       THEN (SELECT count(*) FROM parsed_erp_loc_a101 WHERE file_name = :batch || '/source_erp/LOC_A101.csv' AND reason IS NOT NULL) END AS rows_rejected
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv') THEN :batch || '/source_erp/PX_CAT_G1V2.csv' END AS file_name,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv') THEN 'loaded' ELSE 'missing' END AS status,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv')
       THEN (SELECT count(*) FROM parsed_erp_px_cat_g1v2 WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv' AND reason IS NULL) END AS rows_loaded,
  CASE WHEN EXISTS (SELECT 1 FROM landing_lines WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv')
       THEN (SELECT count(*) FROM parsed_erp_px_cat_g1v2 WHERE file_name = :batch || '/source_erp/PX_CAT_G1V2.csv' AND reason IS NOT NULL) END AS rows_rejected
