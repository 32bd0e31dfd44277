-- Leads of all years with their lead source; unknown values as 'ZZZ'.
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
)
SELECT company_id, country_code, call_ref_no, asset_id, call_status, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS asset_status, equipment_id, eq_type AS equipment_type, coalesce(company_location_code, 'ZZZ') AS comp_loc, coalesce(organogram_level_code, 'ZZZ') AS org_lvl_code, CASE WHEN udf_char_4 IS NULL OR udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END AS lead_source
FROM rows_
