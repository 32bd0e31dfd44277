-- Leads by year-month matched to equipment of type 'OIL-FREE-SCREW'.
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
   AND e.equipment_type = 'OIL-FREE-SCREW'
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
)
SELECT company_id, country_code, strftime(created_on_date, '%Y-%m') AS group_value,
  strftime(created_on_date, '%Y%b') AS summary_name, count(*) AS value
FROM rows_ WHERE eq_type = 'OIL-FREE-SCREW'
GROUP BY company_id, country_code, strftime(created_on_date, '%Y-%m'), strftime(created_on_date, '%Y%b')
