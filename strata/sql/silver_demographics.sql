-- ERP demographics: NAS prefix removed once, future birth dates dropped, gender standardised.
SELECT
  CASE WHEN starts_with(upper(cid), 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
  CASE WHEN bdate > CAST(CAST(:as_of AS TIMESTAMP) AS DATE) THEN NULL ELSE bdate END AS bdate,
  CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
       WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
       ELSE 'n/a' END AS gen,
  CAST(:as_of AS TIMESTAMP) AS dwh_load_date
FROM erp_cust_az12
