-- uses: check_duplicate_key, check_primary_key, check_whitespace, check_required_text, check_orphans, check_non_negative, check_product_date_order, check_sales_date_order, check_int_date, check_sales_equation, check_key_prefix, check_future_date, check_source_precedence, check_star_integrity, check_join_fanout, check_current_version, check_surrogate_keys
SELECT 'check_duplicate_key' AS check_name, (SELECT count(*) FROM check_duplicate_key) AS violations
UNION ALL
SELECT 'check_primary_key' AS check_name, (SELECT count(*) FROM check_primary_key) AS violations
UNION ALL
SELECT 'check_whitespace' AS check_name, (SELECT count(*) FROM check_whitespace) AS violations
UNION ALL
SELECT 'check_required_text' AS check_name, (SELECT count(*) FROM check_required_text) AS violations
UNION ALL
SELECT 'check_orphans' AS check_name, (SELECT count(*) FROM check_orphans) AS violations
UNION ALL
SELECT 'check_non_negative' AS check_name, (SELECT count(*) FROM check_non_negative) AS violations
UNION ALL
SELECT 'check_product_date_order' AS check_name, (SELECT count(*) FROM check_product_date_order) AS violations
UNION ALL
SELECT 'check_sales_date_order' AS check_name, (SELECT count(*) FROM check_sales_date_order) AS violations
UNION ALL
SELECT 'check_int_date' AS check_name, (SELECT count(*) FROM check_int_date) AS violations
UNION ALL
SELECT 'check_sales_equation' AS check_name, (SELECT count(*) FROM check_sales_equation) AS violations
UNION ALL
SELECT 'check_key_prefix' AS check_name, (SELECT count(*) FROM check_key_prefix) AS violations
UNION ALL
SELECT 'check_future_date' AS check_name, (SELECT count(*) FROM check_future_date) AS violations
UNION ALL
SELECT 'check_source_precedence' AS check_name, (SELECT count(*) FROM check_source_precedence) AS violations
UNION ALL
SELECT 'check_star_integrity' AS check_name, (SELECT count(*) FROM check_star_integrity) AS violations
UNION ALL
SELECT 'check_join_fanout' AS check_name, (SELECT count(*) FROM check_join_fanout) AS violations
UNION ALL
SELECT 'check_current_version' AS check_name, (SELECT count(*) FROM check_current_version) AS violations
UNION ALL
SELECT 'check_surrogate_keys', (SELECT count(*) FROM check_surrogate_keys WHERE NOT ok)
