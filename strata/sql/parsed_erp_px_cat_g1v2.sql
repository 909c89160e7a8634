-- Data lines of every delivered PX_CAT_G1V2.csv, split at commas, with the reason a line is rejected.
SELECT *, CASE
      WHEN field_count <> 4 THEN 'field_count'
      WHEN f1 IS NOT NULL AND NOT (length(f1) <= 50) THEN 'too_long'
      WHEN f2 IS NOT NULL AND NOT (length(f2) <= 50) THEN 'too_long'
      WHEN f3 IS NOT NULL AND NOT (length(f3) <= 50) THEN 'too_long'
      WHEN f4 IS NOT NULL AND NOT (length(f4) <= 50) THEN 'too_long'
    END AS reason
FROM (
  SELECT file_name, line_no, line, len(p) AS field_count,
    nullif(p[1], '') AS f1,
    nullif(p[2], '') AS f2,
    nullif(p[3], '') AS f3,
    nullif(p[4], '') AS f4
  FROM (
    SELECT file_name, line_no, line, string_split(line, ',') AS p FROM landing_lines
    WHERE ends_with(file_name, '/source_erp/PX_CAT_G1V2.csv') AND line_no <> 1 AND line <> ''
  ) s
) t
