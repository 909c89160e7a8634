-- uses: fact_sales
SELECT order_number,
  count(*) AS order_lines,
  count(DISTINCT product_key) AS distinct_products,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  min(order_date) AS order_date
FROM fact_sales
GROUP BY order_number
