-- uses: dim_customers, dim_products
SELECT 'dim_customers' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', min(product_number), count(*)
FROM dim_products GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1
