-- Leads of all years per lead source within each location, dealer, warranty
-- flag, year-month and type. NULL and blank sources are two series, both named 'ZZZ'.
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
modes AS (
  SELECT company_id, country_code, 'company_location' AS summary_by, company_location_code AS group_value, CASE WHEN udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END AS series_value FROM rows_
  UNION ALL SELECT company_id, country_code, 'org_lvl_code', organogram_level_code, CASE WHEN udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END FROM rows_
  UNION ALL SELECT company_id, country_code, 'asset_status', CAST(asset_in_warranty_ind AS VARCHAR), CASE WHEN udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END FROM rows_
  UNION ALL SELECT company_id, country_code, 'month_wise', strftime(created_on_date, '%Y-%m'), CASE WHEN udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END FROM rows_
  UNION ALL SELECT company_id, country_code, 'equipment_type', eq_type, CASE WHEN udf_char_4 = '' THEN 'ZZZ' ELSE udf_char_4 END FROM rows_
)
SELECT company_id, country_code, summary_by, group_value,
  CASE summary_by
    WHEN 'company_location' THEN coalesce(group_value, 'ZZZ')
    WHEN 'asset_status' THEN CASE WHEN group_value = 'true' THEN 'In-Warranty' ELSE 'Out of Warranty' END
    WHEN 'month_wise' THEN strftime(strptime(group_value || '-01', '%Y-%m-%d'), '%Y%b')
    ELSE group_value END AS summary_name,
  series_value, coalesce(series_value, 'ZZZ') AS series_name, count(*) AS value
FROM modes
GROUP BY company_id, country_code, summary_by, group_value, series_value
