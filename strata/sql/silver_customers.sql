-- Newest row per customer id, names trimmed, codes decoded.
SELECT
  cst_id,
  cst_key,
  trim(cst_firstname, ' ') AS cst_firstname,
  trim(cst_lastname, ' ') AS cst_lastname,
  CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
  CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
  cst_create_date,
  CAST(:as_of AS TIMESTAMP) AS dwh_load_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST
  ) AS newest
  FROM crm_cust_info
  WHERE cst_id IS NOT NULL
) t
WHERE newest = 1
