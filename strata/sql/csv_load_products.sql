-- uses: parsed_crm_prd_info
SELECT file_name, line_no,
  CAST(f1 AS BIGINT) AS prd_id,
  f2 AS prd_key,
  f3 AS prd_nm,
  CAST(f4 AS INTEGER) AS prd_cost,
  f5 AS prd_line,
  CAST(coalesce(try_strptime(f6, '%Y-%m-%d %H:%M:%S'), try_strptime(f6, '%Y-%m-%d')) AS TIMESTAMP) AS prd_start_dt,
  CAST(coalesce(try_strptime(f7, '%Y-%m-%d %H:%M:%S'), try_strptime(f7, '%Y-%m-%d')) AS TIMESTAMP) AS prd_end_dt
FROM parsed_crm_prd_info
WHERE reason IS NULL
