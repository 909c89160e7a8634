-- uses: csv_load_sales
SELECT * FROM crm_sales_details
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM csv_load_sales
WHERE file_name = :batch || '/source_crm/sales_details.csv'
