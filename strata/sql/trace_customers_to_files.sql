-- uses: csv_load_customers, csv_load_demographics, csv_load_locations
-- The delivered lines behind every customer of a batch.
WITH ranked AS (
  SELECT *, split_part(file_name, '/', 1) AS batch, row_number() OVER (
    PARTITION BY split_part(file_name, '/', 1), cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
      cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST, line_no
  ) AS place
  FROM csv_load_customers WHERE cst_id IS NOT NULL
),
erp AS (
  SELECT file_name, line_no, 'demographics' AS role,
    CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid FROM csv_load_demographics
  UNION ALL
  SELECT file_name, line_no, 'location', CASE WHEN upper(cid) LIKE 'AW-%' THEN replace(cid, '-', '') ELSE cid END
  FROM csv_load_locations
),
traced AS (
  SELECT cst_id AS customer_id, file_name, line_no, CASE place WHEN 1 THEN 'master' ELSE 'superseded' END AS role FROM ranked
  UNION ALL
  SELECT cst_id, erp.file_name, erp.line_no, role FROM erp JOIN ranked ON place = 1
    AND split_part(erp.file_name, '/', 1) = batch AND upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
)
SELECT customer_id, file_name, line_no, role, line FROM traced JOIN landing_lines USING (file_name, line_no)
