-- uses: parsed_erp_cust_az12
SELECT file_name, line_no,
  f1 AS cid,
  CAST(try_strptime(f2, '%Y-%m-%d') AS DATE) AS bdate,
  f3 AS gen
FROM parsed_erp_cust_az12
WHERE reason IS NULL
