-- uses: fact_sales, dim_products
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_key, p.product_number, p.product_name, p.category,
  p.subcategory, r.total_sales, r.total_quantity
FROM (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC, product_key ASC) AS rank
  FROM (
    SELECT product_key, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
      CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
    FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key
  ) t
) r
LEFT JOIN dim_products p ON p.product_key = r.product_key
WHERE r.rank <= :k
