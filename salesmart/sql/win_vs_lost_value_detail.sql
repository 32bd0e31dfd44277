-- Current-year wins and losses with non-zero charges, labelled Win or Lost.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator IN ('1', '0') AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c LEFT JOIN equipment e ON e.equipment_id = c.equipment_id
),
valued AS (SELECT *, CASE WHEN won_lost_indicator = '1' THEN coalesce(charges_net_amount, 0) ELSE charges_net_amount END AS amt FROM rows_)
SELECT company_id, country_code, call_ref_no, asset_id, call_status, CASE WHEN asset_in_warranty_ind THEN 'In-Warranty' ELSE 'Out of Warranty' END AS asset_status, CASE WHEN won_lost_indicator = '1' THEN 'Win' ELSE 'Lost' END AS charge_type, CAST(amt AS DECIMAL(14,4)) AS charge_amount, equipment_id, eq_type AS equipment_type, company_location_code AS comp_loc, organogram_level_code AS org_lvl_code
FROM valued WHERE amt <> 0
