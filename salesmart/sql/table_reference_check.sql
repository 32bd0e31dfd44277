-- Keys that find no row in the table they refer to.
WITH used AS (
  SELECT company_id, country_code, 'call_register' AS table_name, 'asset_id' AS column_name, asset_id AS value,
    (company_id, country_code, asset_id) IN (SELECT (company_id, country_code, asset_id) FROM asset_master) AS found
  FROM (SELECT DISTINCT * FROM call_register)
  UNION ALL
  SELECT company_id, country_code, 'call_register' AS table_name, 'equipment_id' AS column_name, equipment_id AS value,
    (company_id, country_code, equipment_id) IN (SELECT (company_id, country_code, equipment_id) FROM equipment) AS found
  FROM (SELECT DISTINCT * FROM call_register)
  UNION ALL
  SELECT company_id, country_code, 'call_register' AS table_name, 'call_mapped_to_employee_id' AS column_name, call_mapped_to_employee_id AS value,
    (company_id, country_code, call_mapped_to_employee_id) IN (SELECT (company_id, country_code, employee_id) FROM employee) AS found
  FROM (SELECT DISTINCT * FROM call_register)
  UNION ALL
  SELECT company_id, country_code, 'call_status_history' AS table_name, 'call_ref_no' AS column_name, call_ref_no AS value,
    (company_id, country_code, call_ref_no) IN (SELECT (company_id, country_code, call_ref_no) FROM call_register) AS found
  FROM (SELECT DISTINCT * FROM call_status_history)
  UNION ALL
  SELECT company_id, country_code, 'asset_master' AS table_name, 'equipment_id' AS column_name, equipment_id AS value,
    (company_id, country_code, equipment_id) IN (SELECT (company_id, country_code, equipment_id) FROM equipment) AS found
  FROM (SELECT DISTINCT * FROM asset_master)
  UNION ALL
  SELECT company_id, country_code, 'asset_master' AS table_name, 'customer_id' AS column_name, customer_id AS value,
    (company_id, country_code, customer_id) IN (SELECT (company_id, country_code, customer_id) FROM customer_master) AS found
  FROM (SELECT DISTINCT * FROM asset_master)
  UNION ALL
  SELECT company_id, country_code, 'asset_master' AS table_name, 'servicing_org_level_code' AS column_name, servicing_org_level_code AS value,
    (company_id, country_code, servicing_org_level_code) IN (SELECT (company_id, country_code, dealer_id) FROM dealer_company_location_mapping) AS found
  FROM (SELECT DISTINCT * FROM asset_master)
  UNION ALL
  SELECT company_id, country_code, 'asset_service_contract' AS table_name, 'asset_id' AS column_name, asset_id AS value,
    (company_id, country_code, asset_id) IN (SELECT (company_id, country_code, asset_id) FROM asset_master) AS found
  FROM (SELECT DISTINCT * FROM asset_service_contract)
  UNION ALL
  SELECT company_id, country_code, 'users' AS table_name, 'employee_id' AS column_name, employee_id AS value,
    (company_id, country_code, employee_id) IN (SELECT (company_id, country_code, employee_id) FROM employee) AS found
  FROM (SELECT DISTINCT * FROM users)
  UNION ALL
  SELECT company_id, country_code, 'dealer_mapping_to_employee' AS table_name, 'employee_id' AS column_name, employee_id AS value,
    (company_id, country_code, employee_id) IN (SELECT (company_id, country_code, employee_id) FROM employee) AS found
  FROM (SELECT DISTINCT * FROM dealer_mapping_to_employee)),
judged AS (SELECT *, value IS NULL OR (column_name = 'equipment_id' AND value = 'ZZZ') AS missing FROM used)
SELECT company_id, country_code, table_name, column_name, count(*) AS n_rows,
  count(*) FILTER (missing) AS n_empty, count(*) FILTER (NOT missing AND NOT found) AS n_unmatched,
  count(DISTINCT value) FILTER (NOT missing AND NOT found) AS n_unmatched_values
FROM judged GROUP BY ALL
