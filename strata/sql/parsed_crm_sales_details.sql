-- Data lines of every delivered sales_details.csv, split at commas, with the reason a line is rejected.
SELECT *, CASE
      WHEN field_count <> 9 THEN 'field_count'
      WHEN f1 IS NOT NULL AND NOT (length(f1) <= 50) THEN 'too_long'
      WHEN f2 IS NOT NULL AND NOT (length(f2) <= 50) THEN 'too_long'
      WHEN f3 IS NOT NULL AND NOT (regexp_full_match(f3, '-?[0-9]+') AND try_cast(f3 AS BIGINT) IS NOT NULL) THEN 'bad_integer'
      WHEN f4 IS NOT NULL AND NOT (regexp_full_match(f4, '-?[0-9]+') AND try_cast(f4 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
      WHEN f5 IS NOT NULL AND NOT (regexp_full_match(f5, '-?[0-9]+') AND try_cast(f5 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
      WHEN f6 IS NOT NULL AND NOT (regexp_full_match(f6, '-?[0-9]+') AND try_cast(f6 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
      WHEN f7 IS NOT NULL AND NOT (regexp_full_match(f7, '-?[0-9]+') AND try_cast(f7 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
      WHEN f8 IS NOT NULL AND NOT (regexp_full_match(f8, '-?[0-9]+') AND try_cast(f8 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
      WHEN f9 IS NOT NULL AND NOT (regexp_full_match(f9, '-?[0-9]+') AND try_cast(f9 AS INTEGER) IS NOT NULL) THEN 'bad_integer'
    END AS reason
FROM (
  SELECT file_name, line_no, line, len(p) AS field_count,
    nullif(p[1], '') AS f1,
    nullif(p[2], '') AS f2,
    nullif(p[3], '') AS f3,
    nullif(p[4], '') AS f4,
    nullif(p[5], '') AS f5,
    nullif(p[6], '') AS f6,
    nullif(p[7], '') AS f7,
    nullif(p[8], '') AS f8,
    nullif(p[9], '') AS f9
  FROM (
    SELECT file_name, line_no, line, string_split(line, ',') AS p FROM landing_lines
    WHERE ends_with(file_name, '/source_crm/sales_details.csv') AND line_no <> 1 AND line <> ''
  ) s
) t
