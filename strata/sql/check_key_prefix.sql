-- uses: silver_customers, silver_demographics
SELECT 'silver_customers' AS table_name, cst_key AS key_value, count(*) AS row_count
FROM silver_customers WHERE starts_with(upper(cst_key), 'NAS') GROUP BY 2
UNION ALL
SELECT 'silver_demographics', cid, count(*)
FROM silver_demographics WHERE starts_with(upper(cid), 'NAS') GROUP BY 2
