SELECT *
FROM crm_sales_details
WHERE sls_ord_num IS NULL OR starts_with(sls_ord_num, ' ') OR ends_with(sls_ord_num, ' ')
