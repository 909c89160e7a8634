-- uses: parsed_crm_cust_info, parsed_crm_prd_info, parsed_crm_sales_details, parsed_erp_cust_az12, parsed_erp_loc_a101, parsed_erp_px_cat_g1v2
SELECT l.file_name,
  min(split_part(l.file_name, '/', 1)) AS batch,
  min(CASE
    WHEN ends_with(l.file_name, '/source_crm/cust_info.csv') THEN 'crm_cust_info'
    WHEN ends_with(l.file_name, '/source_crm/prd_info.csv') THEN 'crm_prd_info'
    WHEN ends_with(l.file_name, '/source_crm/sales_details.csv') THEN 'crm_sales_details'
    WHEN ends_with(l.file_name, '/source_erp/CUST_AZ12.csv') THEN 'erp_cust_az12'
    WHEN ends_with(l.file_name, '/source_erp/LOC_A101.csv') THEN 'erp_loc_a101'
    WHEN ends_with(l.file_name, '/source_erp/PX_CAT_G1V2.csv') THEN 'erp_px_cat_g1v2'
  END) AS source_table,
  coalesce(bool_or(l.line_no = 1 AND lower(l.line) = CASE
    WHEN ends_with(l.file_name, '/source_crm/cust_info.csv') THEN 'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'
    WHEN ends_with(l.file_name, '/source_crm/prd_info.csv') THEN 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt'
    WHEN ends_with(l.file_name, '/source_crm/sales_details.csv') THEN 'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price'
    WHEN ends_with(l.file_name, '/source_erp/CUST_AZ12.csv') THEN 'cid,bdate,gen'
    WHEN ends_with(l.file_name, '/source_erp/LOC_A101.csv') THEN 'cid,cntry'
    WHEN ends_with(l.file_name, '/source_erp/PX_CAT_G1V2.csv') THEN 'id,cat,subcat,maintenance'
  END), false) AS header_ok,
  count(*) AS total_lines,
  count(*) FILTER (WHERE l.line_no <> 1 AND l.line <> '') AS data_lines,
  count(*) FILTER (WHERE p.line_no IS NOT NULL AND p.reason IS NULL) AS good_lines,
  count(*) FILTER (WHERE p.reason IS NOT NULL) AS bad_lines
FROM landing_lines l
LEFT JOIN (
    SELECT file_name, line_no, reason FROM parsed_crm_cust_info
    UNION ALL SELECT file_name, line_no, reason FROM parsed_crm_prd_info
    UNION ALL SELECT file_name, line_no, reason FROM parsed_crm_sales_details
    UNION ALL SELECT file_name, line_no, reason FROM parsed_erp_cust_az12
    UNION ALL SELECT file_name, line_no, reason FROM parsed_erp_loc_a101
    UNION ALL SELECT file_name, line_no, reason FROM parsed_erp_px_cat_g1v2
) p ON p.file_name = l.file_name AND p.line_no = l.line_no
GROUP BY l.file_name
