-- Rows read and distinct rows published for each dimension table.
SELECT 'equipment' AS table_name, (SELECT count(*) FROM equipment) AS rows_read,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM equipment)) AS rows_published
UNION ALL SELECT 'category_type_link', (SELECT count(*) FROM category_type_link),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM category_type_link))
UNION ALL SELECT 'employee', (SELECT count(*) FROM employee),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM employee))
UNION ALL SELECT 'users', (SELECT count(*) FROM users),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM users))
UNION ALL SELECT 'dealer_mapping_to_employee', (SELECT count(*) FROM dealer_mapping_to_employee),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM dealer_mapping_to_employee))
UNION ALL SELECT 'dealer_company_location_mapping', (SELECT count(*) FROM dealer_company_location_mapping),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM dealer_company_location_mapping))
