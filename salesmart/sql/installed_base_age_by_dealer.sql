-- Installed machines on reportable equipment per servicing dealer and ageing bucket.
WITH cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
a AS (
  SELECT a.*, CAST(date_diff('day', CAST(coalesce(a.lastcheck_date, a.installation_date) AS DATE), DATE '2026-06-30') AS INTEGER) AS d
  FROM (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL) a
  JOIN equipment e ON e.company_id = a.company_id AND e.country_code = a.country_code AND e.equipment_id = a.equipment_id
  WHERE coalesce(e.equipment_category, '') IN (SELECT v FROM cats WHERE cats.company_id = a.company_id AND cats.country_code = a.country_code)
    AND coalesce(e.equipment_type, '') IN (SELECT v FROM types WHERE types.company_id = a.company_id AND types.country_code = a.country_code)
)
SELECT company_id, country_code, servicing_org_level_code,
  CASE WHEN d <= 90 THEN 'Three Mo' WHEN d <= 180 THEN 'Six Mo' WHEN d <= 365 THEN 'One Yr'
       WHEN d <= 730 THEN 'One+ Yr' WHEN d <= 1095 THEN 'Two+ Yr' ELSE 'Three+ Yr' END AS ageing_period,
  CASE WHEN d <= 90 THEN 1 WHEN d <= 180 THEN 2 WHEN d <= 365 THEN 3
       WHEN d <= 730 THEN 4 WHEN d <= 1095 THEN 5 ELSE 6 END AS bucket_rank,
  count(*) AS n
FROM a GROUP BY ALL
