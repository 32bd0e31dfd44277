-- Leads by location for every (employee, role), limited to the role's scope
-- within the employee's tenant.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status IN ('O', 'A', 'I', 'QG') AND equipment_id IS NOT NULL),
cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v
         FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v
          FROM category_type_link WHERE link_type = 'EC'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c
  LEFT JOIN equipment e
    ON e.equipment_id = c.equipment_id
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
),
u AS (SELECT DISTINCT company_id, country_code, employee_id, user_group_id FROM users),
e AS (SELECT DISTINCT company_id, country_code, employee_id, location_code, organogram_level_no, organogram_level_code FROM employee),
s AS (SELECT u.*, e.location_code, e.organogram_level_no AS lvl_no, e.organogram_level_code AS lvl_code
      FROM u LEFT JOIN e USING (company_id, country_code, employee_id))
SELECT s.company_id, s.country_code, s.employee_id, s.user_group_id, r.company_location_code, count(*) AS n
FROM s JOIN rows_ r ON r.company_id = s.company_id AND r.country_code = s.country_code AND (
     (s.user_group_id IN ('DLRCORDASQ', 'SCOORD-DLR') AND r.organogram_level_no = s.lvl_no AND r.organogram_level_code = s.lvl_code)
  OR (s.user_group_id IN ('SM-OEM', 'RM', 'RSM', 'RPM') AND r.company_location_code = s.location_code)
  OR (s.user_group_id = 'OEM_SENGG' AND r.call_mapped_to_employee_id = s.employee_id)
  OR (s.user_group_id NOT IN ('DLRCORDASQ', 'SCOORD-DLR', 'SM-OEM', 'RM', 'RSM', 'RPM', 'OEM_SENGG')))
GROUP BY ALL
