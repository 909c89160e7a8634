-- uses: fact_sales
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  count(*) AS lines,
  avg(datediff('day', order_date, shipping_date)) AS avg_days,
  CAST(min(datediff('day', order_date, shipping_date)) AS INTEGER) AS min_days,
  CAST(max(datediff('day', order_date, shipping_date)) AS INTEGER) AS max_days,
  count(*) FILTER (WHERE shipping_date < order_date) AS early_lines
FROM fact_sales
WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1
