-- uses: fact_sales
SELECT customer_key,
  count(DISTINCT order_number) AS orders,
  count(*) AS order_lines,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM fact_sales
WHERE customer_key IS NOT NULL
GROUP BY customer_key
