-- Current-year wins and losses labelled Won or Lost.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator IN ('1', '0') AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c LEFT JOIN equipment e ON e.equipment_id = c.equipment_id
)
SELECT company_id, country_code, call_ref_no, asset_id, call_status, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS asset_status, equipment_id, eq_type AS equipment_type, company_location_code AS comp_loc, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS projection_type, organogram_level_code AS org_lvl_code
FROM rows_
