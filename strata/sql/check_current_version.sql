-- uses: product_versions
SELECT min(prd_key) AS prd_key, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_rows
FROM product_versions
GROUP BY upper(rtrim(prd_key, ' '))
HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) <> 1
