-- uses: fact_sales
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(*) AS order_lines,
  count(DISTINCT order_number) AS orders,
  count(DISTINCT customer_key) AS customers
FROM fact_sales
GROUP BY 1
