-- Pairs of products that share an order, and how much more often than chance.
WITH bought AS (
  SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key, ' ')) AS product
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
sold AS (SELECT product, count(*) AS orders FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
  any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT ord) FROM bought) / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM bought a JOIN bought b ON a.ord = b.ord AND a.product < b.product
JOIN sold sa ON sa.product = a.product JOIN sold sb ON sb.product = b.product
GROUP BY a.product, b.product
