-- Current-year open projections, one row per call and equipment match.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category IN ('PE', 'EQ') AND call_status IS NOT NULL AND call_status NOT IN ('CO', 'WC', 'OD', 'CC') AND equipment_id IS NOT NULL AND equipment_id <> 'ZZZ' AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v
         FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v
          FROM category_type_link WHERE link_type = 'EC'),
rows_ AS (
  SELECT c.*, e.equipment_type AS eq_type
  FROM calls c
  JOIN equipment e
    ON e.company_id = c.company_id AND e.country_code = c.country_code
   AND e.equipment_id = c.equipment_id
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
)
SELECT company_id, country_code, call_ref_no, asset_id, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS asset_status, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS summary_name, equipment_id, call_status, eq_type AS equipment_type, organogram_level_code AS org_lvl_code, company_location_code AS comp_loc
FROM rows_
