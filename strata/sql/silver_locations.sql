-- ERP countries: AW- keys lose their hyphens, codes spelled out, blanks n/a.
SELECT
  CASE WHEN starts_with(upper(cid), 'AW-') THEN replace(cid, '-', '') ELSE cid END AS cid,
  CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       ELSE trim(cntry, ' ') END AS cntry,
  CAST(:as_of AS TIMESTAMP) AS dwh_load_date
FROM erp_loc_a101
