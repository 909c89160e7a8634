-- Bronze product rows with the end date derived from the next version's start.
SELECT
  prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
  CAST(lead(prd_start_dt) OVER (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
             prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
  ) AS DATE) - 1 AS prd_end_dt
FROM crm_prd_info
