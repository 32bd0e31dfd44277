-- Every level of the month, zone, dealer, assignee drill path of leads.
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
p AS (SELECT company_id, country_code, strftime(created_on_date, '%Y-%m') AS month, company_location_code AS zone,
        organogram_level_code AS dealer, call_mapped_to_employee_id AS assignee FROM rows_)
SELECT company_id, country_code, 0 AS level, month, NULL AS zone, NULL AS dealer, NULL AS assignee, count(*) AS n FROM p GROUP BY ALL
UNION ALL SELECT company_id, country_code, 1, month, zone, NULL, NULL, count(*) FROM p GROUP BY ALL
UNION ALL SELECT company_id, country_code, 2, month, zone, dealer, NULL, count(*) FROM p GROUP BY ALL
UNION ALL SELECT company_id, country_code, 3, month, zone, dealer, assignee, count(*) FROM p GROUP BY ALL
