-- uses: silver_products, silver_customers, silver_locations
SELECT 'sales_product' AS check_name, min(s.sls_prd_key) AS child_key, count(*) AS row_count
FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY upper(rtrim(s.sls_prd_key, ' '))
UNION ALL
SELECT 'sales_customer', CAST(s.sls_cust_id AS VARCHAR), count(*)
FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY s.sls_cust_id
UNION ALL
SELECT 'location_customer', min(l.cid), count(*)
FROM silver_locations l
WHERE l.cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
GROUP BY upper(rtrim(l.cid, ' '))
UNION ALL
SELECT 'category_product', min(k.id), count(*)
FROM erp_px_cat_g1v2 k
WHERE k.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' ')))
GROUP BY upper(rtrim(k.id, ' '))
