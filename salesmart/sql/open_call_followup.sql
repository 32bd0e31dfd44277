-- Open sales calls with the days since their last status change and the assignee's name.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status IS NOT NULL
    AND call_status NOT IN ('CO', 'WC', 'OD', 'CC') AND created_on_date <= TIMESTAMP '2026-06-30 12:00:00')
SELECT company_id, country_code, call_ref_no, call_type, call_status, last_change,
  CAST(date_diff('day', CAST(last_change AS DATE), DATE '2026-06-30') AS INTEGER) AS no_of_days,
  asset_id, equipment_id, organogram_level_code AS org_lvl_code, emp_name, company_location_code AS comp_loc
FROM (SELECT c.*, coalesce(
        (SELECT max(h.changed_on_date) FROM call_status_history h
         WHERE h.company_id = c.company_id AND h.country_code = c.country_code
           AND h.call_ref_no = c.call_ref_no AND trim(c.call_ref_no) <> ''
           AND h.changed_on_date <= TIMESTAMP '2026-06-30 12:00:00'), c.created_on_date) AS last_change,
        (SELECT min(e.employee_name) FROM employee e
         WHERE e.company_id = c.company_id AND e.country_code = c.country_code
           AND e.employee_id = c.call_mapped_to_employee_id) AS emp_name
      FROM calls c)
