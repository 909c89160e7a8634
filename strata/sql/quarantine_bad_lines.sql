-- uses: parsed_crm_cust_info, parsed_crm_prd_info, parsed_crm_sales_details, parsed_erp_cust_az12, parsed_erp_loc_a101, parsed_erp_px_cat_g1v2
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_crm_cust_info WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_crm_prd_info WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_crm_sales_details WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_erp_cust_az12 WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_erp_loc_a101 WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason FROM parsed_erp_px_cat_g1v2 WHERE reason IS NOT NULL
