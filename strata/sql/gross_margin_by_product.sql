-- uses: fact_sales, dim_products
-- Sales, present cost and margin of every sold product.
SELECT product_id, product_number, product_name, category, subcategory,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) * cost AS BIGINT) AS total_cost,
  CAST(sum(sales) - sum(quantity) * cost AS BIGINT) AS margin,
  (sum(sales) - sum(quantity) * cost) / nullif(sum(sales), 0) AS margin_share
FROM fact_sales JOIN dim_products USING (product_key)
WHERE sales IS NOT NULL AND quantity IS NOT NULL
GROUP BY product_key, product_id, product_number, product_name, category, subcategory, cost
