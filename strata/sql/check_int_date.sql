SELECT 'sls_order_dt' AS column_name, nullif(sls_order_dt, 0) AS value, count(*) AS row_count
FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
GROUP BY 2
UNION ALL
SELECT 'sls_ship_dt', nullif(sls_ship_dt, 0), count(*)
FROM crm_sales_details
WHERE sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8
GROUP BY 2
UNION ALL
SELECT 'sls_due_dt', nullif(sls_due_dt, 0), count(*)
FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
GROUP BY 2
