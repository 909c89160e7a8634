-- uses: silver_products, silver_categories
SELECT
  row_number() OVER (
    ORDER BY product_id NULLS FIRST, start_date NULLS FIRST, product_number NULLS FIRST,
             category_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
             subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, line NULLS FIRST
  ) AS product_key,
  *
FROM (
  SELECT
    pn.prd_id AS product_id,
    pn.cat_id AS category_id,
    pn.prd_key AS product_number,
    pn.prd_nm AS product_name,
    pc.cat AS category,
    pc.subcat AS subcategory,
    pc.maintenance,
    pn.prd_cost AS cost,
    pn.prd_line AS line,
    pn.prd_start_dt AS start_date
  FROM silver_products pn
  LEFT JOIN silver_categories pc ON upper(rtrim(pc.id, ' ')) = upper(rtrim(pn.cat_id, ' '))
  WHERE pn.prd_end_dt IS NULL
) t
