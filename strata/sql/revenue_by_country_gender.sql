-- uses: sales_star
SELECT country, gender, marital_status,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(*) AS order_lines,
  count(DISTINCT customer_number) AS customers
FROM sales_star
GROUP BY 1, 2, 3
