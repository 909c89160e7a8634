-- uses: silver_products
SELECT min(sls_prd_key) AS sls_prd_key
FROM crm_sales_details
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products)
GROUP BY upper(rtrim(sls_prd_key, ' '))
