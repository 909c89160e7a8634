-- uses: sales_star
SELECT category, subcategory, total_sales,
  CASE WHEN sum(total_sales) OVER (PARTITION BY category) <> 0
       THEN CAST(total_sales AS DOUBLE) / sum(total_sales) OVER (PARTITION BY category) END AS share
FROM (
  SELECT category, subcategory, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
  FROM sales_star
  GROUP BY 1, 2
) t
