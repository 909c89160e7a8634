-- uses: parsed_crm_sales_details
SELECT file_name, line_no,
  f1 AS sls_ord_num,
  f2 AS sls_prd_key,
  CAST(f3 AS BIGINT) AS sls_cust_id,
  CAST(f4 AS INTEGER) AS sls_order_dt,
  CAST(f5 AS INTEGER) AS sls_ship_dt,
  CAST(f6 AS INTEGER) AS sls_due_dt,
  CAST(f7 AS INTEGER) AS sls_sales,
  CAST(f8 AS INTEGER) AS sls_quantity,
  CAST(f9 AS INTEGER) AS sls_price
FROM parsed_crm_sales_details
WHERE reason IS NULL
