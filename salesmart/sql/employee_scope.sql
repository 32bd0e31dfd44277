-- Scope granted by each (employee, role): dealer level and code, location,
-- mapped engineer, or everything.
WITH u AS (SELECT DISTINCT company_id, country_code, employee_id, user_group_id FROM users),
e AS (SELECT DISTINCT company_id, country_code, employee_id, location_code, organogram_level_no, organogram_level_code FROM employee),
k AS (
  SELECT u.*, e.location_code, e.organogram_level_no, e.organogram_level_code,
    CASE WHEN user_group_id IN ('DLRCORDASQ', 'SCOORD-DLR') THEN 'DEALER'
         WHEN user_group_id IN ('SM-OEM', 'RM', 'RSM', 'RPM') THEN 'LOCATION'
         WHEN user_group_id = 'OEM_SENGG' THEN 'ENGINEER' ELSE 'ALL' END AS scope_kind
  FROM u LEFT JOIN e USING (company_id, country_code, employee_id)
)
SELECT company_id, country_code, employee_id, user_group_id, scope_kind,
  CASE WHEN scope_kind = 'DEALER' THEN organogram_level_no END AS level_no,
  CASE WHEN scope_kind = 'DEALER' THEN organogram_level_code END AS level_code,
  CASE WHEN scope_kind = 'LOCATION' THEN location_code END AS location,
  CASE WHEN scope_kind = 'ENGINEER' THEN employee_id END AS mapped_employee
FROM k
