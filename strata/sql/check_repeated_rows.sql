SELECT *, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
HAVING count(*) > 1
