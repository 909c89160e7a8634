-- uses: parsed_erp_loc_a101
SELECT file_name, line_no,
  f1 AS cid,
  f2 AS cntry
FROM parsed_erp_loc_a101
WHERE reason IS NULL
