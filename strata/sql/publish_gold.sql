-- uses: dim_customers, dim_products, fact_sales
SELECT 'dim_customers' AS object_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
