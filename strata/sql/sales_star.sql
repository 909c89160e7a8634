-- uses: fact_sales, dim_customers, dim_products
SELECT
  f.order_number, f.order_date, f.sales, f.quantity, f.price,
  c.customer_number, c.country, c.gender, c.marital_status,
  p.product_number, p.product_name, p.category, p.subcategory, p.line
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
