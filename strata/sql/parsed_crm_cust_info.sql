-- Data lines of every delivered cust_info.csv, split at commas, with the reason a line is rejected.
SELECT *, CASE
      WHEN field_count <> 7 THEN 'field_count'
      WHEN f1 IS NOT NULL AND NOT (regexp_full_match(f1, '-?[0-9]+') AND try_cast(f1 AS BIGINT) IS NOT NULL) THEN 'bad_integer'
      WHEN f2 IS NOT NULL AND NOT (length(f2) <= 50) THEN 'too_long'
      WHEN f3 IS NOT NULL AND NOT (length(f3) <= 50) THEN 'too_long'
      WHEN f4 IS NOT NULL AND NOT (length(f4) <= 50) THEN 'too_long'
      WHEN f5 IS NOT NULL AND NOT (length(f5) <= 50) THEN 'too_long'
      WHEN f6 IS NOT NULL AND NOT (length(f6) <= 50) THEN 'too_long'
      WHEN f7 IS NOT NULL AND NOT (regexp_full_match(f7, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f7, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
    END AS reason
FROM (
  SELECT file_name, line_no, line, len(p) AS field_count,
    nullif(p[1], '') AS f1,
    nullif(p[2], '') AS f2,
    nullif(p[3], '') AS f3,
    nullif(p[4], '') AS f4,
    nullif(p[5], '') AS f5,
    nullif(p[6], '') AS f6,
    nullif(p[7], '') AS f7
  FROM (
    SELECT file_name, line_no, line, string_split(line, ',') AS p FROM landing_lines
    WHERE ends_with(file_name, '/source_crm/cust_info.csv') AND line_no <> 1 AND line <> ''
  ) s
) t
