-- Leads against unknown equipment: equipment id 'ZZZ', matched only to equipment rows of type 'ZZZ'.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status IN ('O', 'A', 'I', 'QG') AND equipment_id IS NOT NULL AND equipment_id = 'ZZZ'),
cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v
         FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v
          FROM category_type_link WHERE link_type = 'EC'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c
  LEFT JOIN equipment e
    ON e.equipment_id = c.equipment_id
   AND e.equipment_type = 'ZZZ'
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
),
modes AS (
  SELECT company_id, country_code, 'company_location' AS summary_by, company_location_code AS group_value FROM rows_
  UNION ALL SELECT company_id, country_code, 'org_lvl_code' AS summary_by, organogram_level_code AS group_value FROM rows_
  UNION ALL SELECT company_id, country_code, 'asset_status' AS summary_by, CAST(asset_in_warranty_ind AS VARCHAR) AS group_value FROM rows_
  UNION ALL SELECT company_id, country_code, 'month_wise' AS summary_by, strftime(created_on_date, '%Y-%m') AS group_value FROM rows_
  UNION ALL SELECT company_id, country_code, 'equipment_type' AS summary_by, eq_type AS group_value FROM rows_
)
SELECT company_id, country_code, summary_by, group_value,
  CASE summary_by
    WHEN 'asset_status' THEN CASE WHEN group_value = 'true' THEN 'In-Warranty' ELSE 'Out of Warranty' END
    WHEN 'month_wise' THEN strftime(strptime(group_value || '-01', '%Y-%m-%d'), '%Y%b')
    WHEN 'month' THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][CAST(group_value AS INTEGER)]
    ELSE group_value END AS summary_name,
  count(*) AS value
FROM modes
GROUP BY company_id, country_code, summary_by, group_value
