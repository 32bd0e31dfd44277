-- Per machine: engineers mapped to its dealer for its category and type
-- ('ALL' matches any value); the pick prefers fewer wildcards, then the
-- smallest employee id.
WITH a AS (
  SELECT a.company_id, a.country_code, a.asset_id, a.servicing_org_level_code, e.equipment_category, e.equipment_type
  FROM (SELECT DISTINCT * FROM asset_master) a
  JOIN equipment e ON e.company_id = a.company_id AND e.country_code = a.country_code AND e.equipment_id = a.equipment_id
),
m AS (SELECT * FROM dealer_mapping_to_employee WHERE mapping_purpose_code = 'OEMSEMAPPING'),
hits AS (
  SELECT a.company_id, a.country_code, a.servicing_org_level_code, a.equipment_category, a.equipment_type,
    min_by(m.employee_id, (CAST(m.equipment_category = 'ALL' AS INTEGER) + CAST(m.equipment_type = 'ALL' AS INTEGER), m.employee_id)) AS pick,
    count(DISTINCT m.employee_id) AS n
  FROM (SELECT DISTINCT company_id, country_code, servicing_org_level_code, equipment_category, equipment_type FROM a) a
  JOIN m ON m.company_id = a.company_id AND m.country_code = a.country_code AND m.dealer_id = a.servicing_org_level_code
   AND (m.equipment_category = a.equipment_category OR m.equipment_category = 'ALL')
   AND (m.equipment_type = a.equipment_type OR m.equipment_type = 'ALL')
  GROUP BY ALL
)
SELECT a.company_id, a.country_code, a.asset_id, a.servicing_org_level_code, a.equipment_category, a.equipment_type,
  h.pick AS mapped_to_employee, coalesce(h.n, 0) AS n_matches
FROM a LEFT JOIN hits h ON h.company_id = a.company_id AND h.country_code = a.country_code
  AND h.servicing_org_level_code = a.servicing_org_level_code
  AND h.equipment_category IS NOT DISTINCT FROM a.equipment_category
  AND h.equipment_type IS NOT DISTINCT FROM a.equipment_type
