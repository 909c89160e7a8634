-- uses: sales_star
SELECT line,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(*) AS order_lines,
  count(DISTINCT product_number) AS products
FROM sales_star
GROUP BY line
