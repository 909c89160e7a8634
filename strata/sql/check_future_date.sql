SELECT bdate, count(*) AS row_count
FROM erp_cust_az12
WHERE bdate > CAST(CAST(:as_of AS TIMESTAMP) AS DATE)
GROUP BY bdate
