-- uses: silver_demographics, silver_locations
SELECT 'silver_demographics' AS table_name, min(cid) AS key_value, count(*) AS row_count,
  count(DISTINCT struct_pack(b := bdate, g := gen)) AS distinct_values
FROM silver_demographics
GROUP BY upper(rtrim(cid, ' '))
HAVING count(DISTINCT struct_pack(b := bdate, g := gen)) > 1
UNION ALL
SELECT 'silver_locations', min(cid), count(*), count(DISTINCT struct_pack(c := cntry))
FROM silver_locations
GROUP BY upper(rtrim(cid, ' '))
HAVING count(DISTINCT struct_pack(c := cntry)) > 1
