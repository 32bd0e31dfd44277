-- All current-year quoted and invoiced legs of calls with a lead source.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND equipment_id <> 'ZZZ' AND udf_char_4 IS NOT NULL AND udf_char_4 <> '' AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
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
),
legs AS (
  SELECT *, 'Quoted' AS charge_type, CAST(proforma_net_amount AS DECIMAL(14,4)) AS charge_amount
    FROM rows_ WHERE call_category = 'PE' AND charges_net_amount = 0
  UNION ALL
  SELECT *, 'Invoiced', CAST(charges_net_amount AS DECIMAL(14,4)) FROM rows_ WHERE call_category = 'PE'
  UNION ALL
  SELECT *, 'Quoted', CAST(udf_float_2 AS DECIMAL(14,4)) FROM rows_ WHERE call_category = 'EQ' AND udf_float_3 = 0
  UNION ALL
  SELECT *, 'Invoiced', CAST(udf_float_3 AS DECIMAL(14,4)) FROM rows_ WHERE call_category = 'EQ'
)
SELECT company_id, country_code, udf_char_4 AS lead_source, charge_type, charge_amount, equipment_id, eq_type AS equipment_type, organogram_level_code AS org_lvl_code, company_location_code AS comp_loc
FROM legs
