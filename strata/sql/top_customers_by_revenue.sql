-- uses: fact_sales, dim_customers
SELECT CAST(r.rank AS INTEGER) AS rank, r.customer_key, c.customer_number, c.first_name, c.last_name,
  c.country, r.total_sales, r.orders
FROM (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC, customer_key ASC) AS rank
  FROM (
    SELECT customer_key, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
      count(DISTINCT order_number) AS orders
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
  ) t
) r
LEFT JOIN dim_customers c ON c.customer_key = r.customer_key
WHERE r.rank <= :k
