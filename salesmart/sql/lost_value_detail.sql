-- Current-year losses with charges.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator = '0' AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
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
SELECT company_id, country_code, call_ref_no, asset_id, call_status, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS asset_status, 'Revenue' AS charge_type, CAST(charges_net_amount AS DECIMAL(14,4)) AS charge_amount, equipment_id, eq_type AS equipment_type, company_location_code AS comp_loc, organogram_level_code AS org_lvl_code
FROM rows_
