-- uses: sales_star
SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, subcategory,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(*) AS order_lines
FROM sales_star
GROUP BY 1, 2, 3
