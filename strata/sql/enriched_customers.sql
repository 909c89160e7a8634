-- uses: silver_customers, silver_demographics, silver_locations
SELECT ci.*, ca.cid AS erp_cid, ca.bdate AS erp_bdate, ca.gen AS erp_gen, cl.cid AS loc_cid, cl.cntry AS loc_cntry
FROM silver_customers ci
LEFT JOIN silver_demographics ca ON upper(rtrim(ca.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
LEFT JOIN silver_locations cl ON upper(rtrim(cl.cid, ' ')) = upper(rtrim(ci.cst_key, ' '))
