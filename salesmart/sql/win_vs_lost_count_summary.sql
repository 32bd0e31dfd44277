-- Current-year wins and losses per mode value, series Won / Lost; equipment of any tenant, no reportable sets.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator IN ('1', '0') AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c LEFT JOIN equipment e ON e.equipment_id = c.equipment_id
),
modes AS (
  SELECT company_id, country_code, 'company_location' AS summary_by, company_location_code AS group_value, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS series_name FROM rows_
  UNION ALL SELECT company_id, country_code, 'org_lvl_code' AS summary_by, organogram_level_code AS group_value, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS series_name FROM rows_
  UNION ALL SELECT company_id, country_code, 'asset_status' AS summary_by, CAST(asset_in_warranty_ind AS VARCHAR) AS group_value, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS series_name FROM rows_
  UNION ALL SELECT company_id, country_code, 'month' AS summary_by, CAST(month(created_on_date) AS VARCHAR) AS group_value, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS series_name FROM rows_
  UNION ALL SELECT company_id, country_code, 'equipment_type' AS summary_by, eq_type AS group_value, CASE WHEN won_lost_indicator = '1' THEN 'Won' ELSE 'Lost' END AS series_name FROM rows_
)
SELECT company_id, country_code, summary_by, group_value,
  CASE summary_by
    WHEN 'asset_status' THEN CASE WHEN group_value = 'true' THEN 'In-Warranty' ELSE 'Out of Warranty' END
    WHEN 'month_wise' THEN strftime(strptime(group_value || '-01', '%Y-%m-%d'), '%Y%b')
    WHEN 'month' THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][CAST(group_value AS INTEGER)]
    ELSE group_value END AS summary_name, series_name,
  count(*) AS value
FROM modes
GROUP BY company_id, country_code, summary_by, group_value, series_name
