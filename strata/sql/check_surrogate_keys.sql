-- uses: dim_customers, dim_products
SELECT 'dim_customers' AS dimension, count(*) AS row_count, count(DISTINCT customer_key) AS distinct_keys,
  min(customer_key) AS min_key, max(customer_key) AS max_key,
  CASE WHEN count(*) = 0 THEN true
       ELSE min(customer_key) = 1 AND max(customer_key) = count(*) AND count(DISTINCT customer_key) = count(*) END AS ok
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(DISTINCT product_key), min(product_key), max(product_key),
  CASE WHEN count(*) = 0 THEN true
       ELSE min(product_key) = 1 AND max(product_key) = count(*) AND count(DISTINCT product_key) = count(*) END
FROM dim_products
