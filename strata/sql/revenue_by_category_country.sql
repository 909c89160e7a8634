-- uses: sales_star
SELECT category, country,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(*) AS order_lines
FROM sales_star
GROUP BY category, country
