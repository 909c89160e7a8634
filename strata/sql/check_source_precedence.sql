-- uses: enriched_customers
SELECT cst_id, crm_gender, erp_gender, merged_gender
FROM (
  SELECT cst_id, cst_gndr AS crm_gender, erp_gen AS erp_gender,
    CASE WHEN upper(rtrim(cst_gndr, ' ')) <> 'N/A' THEN cst_gndr ELSE coalesce(erp_gen, 'n/a') END AS merged_gender
  FROM enriched_customers
) t
WHERE merged_gender IS DISTINCT FROM crm_gender
