-- uses: csv_load_customers, csv_load_products, csv_load_sales, csv_load_demographics, csv_load_locations, csv_load_categories
-- Records that each delivery adds, removes or changes against the one before.
WITH given AS (
  SELECT 'crm_cust_info' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(cst_id AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_customers r
  UNION ALL
  SELECT 'crm_prd_info' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(prd_id AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_products r
  UNION ALL
  SELECT 'crm_sales_details' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(sls_ord_num AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_sales r
  UNION ALL
  SELECT 'erp_cust_az12' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(cid AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_demographics r
  UNION ALL
  SELECT 'erp_loc_a101' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(cid AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_locations r
  UNION ALL
  SELECT 'erp_px_cat_g1v2' AS source_table, split_part(file_name, '/', 1) AS batch, CAST(id AS VARCHAR) AS record_key,
    regexp_replace(CAST(r AS VARCHAR), '.line_no.: [0-9]+', '') AS data
  FROM csv_load_categories r
),
records AS (
  SELECT source_table, batch, record_key, count(*) AS n, list_sort(list(replace(data, batch, ''))) AS data
  FROM given GROUP BY source_table, batch, record_key
),
successions AS (
  SELECT source_table, batch, lag(batch) OVER (PARTITION BY source_table ORDER BY batch) AS previous_batch
  FROM (SELECT DISTINCT split_part(file_name, '/', 1) AS batch, CASE
    WHEN ends_with(file_name, '/source_crm/cust_info.csv') THEN 'crm_cust_info'
    WHEN ends_with(file_name, '/source_crm/prd_info.csv') THEN 'crm_prd_info'
    WHEN ends_with(file_name, '/source_crm/sales_details.csv') THEN 'crm_sales_details'
    WHEN ends_with(file_name, '/source_erp/CUST_AZ12.csv') THEN 'erp_cust_az12'
    WHEN ends_with(file_name, '/source_erp/LOC_A101.csv') THEN 'erp_loc_a101'
    WHEN ends_with(file_name, '/source_erp/PX_CAT_G1V2.csv') THEN 'erp_px_cat_g1v2'
  END AS source_table FROM landing_lines) f WHERE source_table IS NOT NULL
),
later AS (SELECT * FROM successions JOIN records USING (source_table, batch) WHERE previous_batch IS NOT NULL),
earlier AS (
  SELECT s.source_table, s.batch, s.previous_batch, r.record_key, r.n, r.data
  FROM successions s JOIN records r ON r.source_table = s.source_table AND r.batch = s.previous_batch
)
SELECT coalesce(a.source_table, b.source_table) AS source_table, coalesce(a.batch, b.batch) AS batch,
  coalesce(a.previous_batch, b.previous_batch) AS previous_batch, coalesce(a.record_key, b.record_key) AS record_key,
  CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
  coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after
FROM later a FULL JOIN earlier b
  ON a.source_table = b.source_table AND a.batch = b.batch AND a.record_key IS NOT DISTINCT FROM b.record_key
WHERE a.data IS DISTINCT FROM b.data
