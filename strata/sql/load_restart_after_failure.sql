-- uses: load_silver
-- Run 1 is strict: it fails at the sales table when a sales date has eight digits but names no day.
SELECT run, l.table_name,
  CASE WHEN run = 1 AND broken THEN
         CASE WHEN l.table_name IN ('crm_cust_info', 'crm_prd_info') THEN 'loaded'
              WHEN l.table_name = 'crm_sales_details' THEN 'failed'
              ELSE 'skipped' END
       ELSE 'loaded' END AS status,
  CASE WHEN run = 1 AND broken AND l.table_name NOT IN ('crm_cust_info', 'crm_prd_info') THEN NULL
       ELSE l.rows_written END AS rows_written
FROM load_silver l
CROSS JOIN (SELECT CAST(unnest([0, 1, 2]) AS INTEGER) AS run) runs
CROSS JOIN (
  SELECT EXISTS (
    SELECT 1 FROM crm_sales_details,
      (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS d) ds
    WHERE d BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(d AS VARCHAR), '%Y%m%d') IS NULL
  ) AS broken
) b
