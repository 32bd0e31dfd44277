-- Current-year revenue in thousands over the four amount legs.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND equipment_id <> 'ZZZ' AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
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
),
modes AS (
  SELECT company_id, country_code, 'company_location' AS summary_by, company_location_code AS group_value, charge_amount AS amt FROM legs
  UNION ALL SELECT company_id, country_code, 'org_lvl_code' AS summary_by, organogram_level_code AS group_value, charge_amount AS amt FROM legs
  UNION ALL SELECT company_id, country_code, 'call_status' AS summary_by, CASE WHEN call_status IN ('O', 'A', 'QG') THEN 'Not Progressed' WHEN call_status = 'QS' THEN 'Quoted' WHEN coalesce(won_lost_indicator, '0') = '0' THEN 'Lost' ELSE 'Won' END AS group_value, charge_amount AS amt FROM legs
  UNION ALL SELECT company_id, country_code, 'asset_status' AS summary_by, CAST(asset_in_warranty_ind AS VARCHAR) AS group_value, charge_amount AS amt FROM legs
  UNION ALL SELECT company_id, country_code, 'equipment_type' AS summary_by, eq_type AS group_value, charge_amount AS amt FROM legs
)
SELECT company_id, country_code, summary_by, group_value,
  CASE summary_by
    WHEN 'asset_status' THEN CASE WHEN group_value = 'true' THEN 'In-Warranty' ELSE 'Out of Warranty' END
    WHEN 'month_wise' THEN strftime(strptime(group_value || '-01', '%Y-%m-%d'), '%Y%b')
    WHEN 'month' THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][CAST(group_value AS INTEGER)]
    ELSE group_value END AS summary_name,
  coalesce(CAST(CAST(sum(amt) * 10000 AS HUGEINT) // 10000000 AS BIGINT), 0) AS value
FROM modes
GROUP BY company_id, country_code, summary_by, group_value
