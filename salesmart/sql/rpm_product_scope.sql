-- Reportable categories and types mapped to each RPM user for dealer products.
WITH rpm AS (SELECT DISTINCT company_id, country_code, employee_id FROM users WHERE user_group_id = 'RPM'),
m AS (SELECT d.* FROM dealer_mapping_to_employee d
      JOIN rpm r ON r.company_id = d.company_id AND r.country_code = d.country_code AND r.employee_id = d.employee_id
      WHERE d.mapping_purpose_code = 'RPMDLRPRODMAPPING'),
ec AS (SELECT * FROM category_type_link WHERE link_type = 'EC')
SELECT DISTINCT m.company_id, m.country_code, m.employee_id, 'CATEGORY' AS kind, m.equipment_category AS value
FROM m JOIN ec ON ec.company_id = m.company_id AND ec.country_code = m.country_code AND ec.category_code_value = m.equipment_category
UNION
SELECT DISTINCT m.company_id, m.country_code, m.employee_id, 'TYPE', m.equipment_type
FROM m JOIN ec ON ec.company_id = m.company_id AND ec.country_code = m.country_code AND ec.type_code_value = m.equipment_type
