-- uses: parsed_erp_px_cat_g1v2
SELECT file_name, line_no,
  f1 AS id,
  f2 AS cat,
  f3 AS subcat,
  f4 AS maintenance
FROM parsed_erp_px_cat_g1v2
WHERE reason IS NULL
