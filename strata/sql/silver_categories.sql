SELECT id, cat, subcat, maintenance, CAST(:as_of AS TIMESTAMP) AS dwh_load_date
FROM erp_px_cat_g1v2
