-- uses: parsed_crm_cust_info
SELECT file_name, line_no,
  CAST(f1 AS BIGINT) AS cst_id,
  f2 AS cst_key,
  f3 AS cst_firstname,
  f4 AS cst_lastname,
  f5 AS cst_marital_status,
  f6 AS cst_gndr,
  CAST(try_strptime(f7, '%Y-%m-%d') AS DATE) AS cst_create_date
FROM parsed_crm_cust_info
WHERE reason IS NULL
