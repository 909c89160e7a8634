-- uses: silver_sales, dim_customers, dim_products
SELECT
  sd.sls_ord_num AS order_number,
  pr.product_key,
  cu.customer_key,
  sd.sls_order_dt AS order_date,
  sd.sls_ship_dt AS shipping_date,
  sd.sls_due_dt AS due_date,
  sd.sls_sales AS sales,
  sd.sls_quantity AS quantity,
  sd.sls_price AS price
FROM silver_sales sd
LEFT JOIN dim_products pr ON upper(rtrim(pr.product_number, ' ')) = upper(rtrim(sd.sls_prd_key, ' '))
LEFT JOIN dim_customers cu ON cu.customer_id = sd.sls_cust_id
