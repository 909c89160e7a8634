-- uses: enriched_customers
SELECT
  row_number() OVER (
    ORDER BY customer_id NULLS FIRST, country NULLS FIRST, birth_date NULLS FIRST, gender NULLS FIRST,
             customer_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
             marital_status NULLS FIRST, create_date NULLS FIRST
  ) AS customer_key,
  *
FROM (
  SELECT
    cst_id AS customer_id,
    cst_key AS customer_number,
    cst_firstname AS first_name,
    cst_lastname AS last_name,
    loc_cntry AS country,
    CASE WHEN upper(rtrim(cst_gndr, ' ')) <> 'N/A' THEN cst_gndr ELSE coalesce(erp_gen, 'n/a') END AS gender,
    cst_marital_status AS marital_status,
    erp_bdate AS birth_date,
    cst_create_date AS create_date
  FROM enriched_customers
) t
