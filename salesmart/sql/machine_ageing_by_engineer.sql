-- Installed machines on reportable equipment per mapped service engineer
-- (fewest wildcards, then smallest id; NULL when none) and ageing bucket.
WITH cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
m AS (SELECT * FROM dealer_mapping_to_employee WHERE mapping_purpose_code = 'OEMSEMAPPING'),
a AS (
  SELECT a.company_id, a.country_code, a.servicing_org_level_code, e.equipment_category, e.equipment_type,
    CAST(date_diff('day', CAST(coalesce(a.lastcheck_date, a.installation_date) AS DATE), DATE '2026-06-30') AS INTEGER) AS d
  FROM (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL) a
  JOIN equipment e ON e.company_id = a.company_id AND e.country_code = a.country_code AND e.equipment_id = a.equipment_id
  WHERE coalesce(e.equipment_category, '') IN (SELECT v FROM cats WHERE cats.company_id = a.company_id AND cats.country_code = a.country_code)
    AND coalesce(e.equipment_type, '') IN (SELECT v FROM types WHERE types.company_id = a.company_id AND types.country_code = a.country_code)
),
hits AS (
  SELECT k.company_id, k.country_code, k.servicing_org_level_code, k.equipment_category, k.equipment_type,
    min_by(m.employee_id, (CAST(m.equipment_category = 'ALL' AS INTEGER) + CAST(m.equipment_type = 'ALL' AS INTEGER), m.employee_id)) AS pick
  FROM (SELECT DISTINCT company_id, country_code, servicing_org_level_code, equipment_category, equipment_type FROM a) k
  JOIN m ON m.company_id = k.company_id AND m.country_code = k.country_code AND m.dealer_id = k.servicing_org_level_code
   AND (m.equipment_category = k.equipment_category OR m.equipment_category = 'ALL')
   AND (m.equipment_type = k.equipment_type OR m.equipment_type = 'ALL')
  GROUP BY ALL
)
SELECT a.company_id, a.country_code, h.pick AS mapped_to_employee,
  CASE WHEN d <= 90 THEN 'Three Mo' WHEN d <= 180 THEN 'Six Mo' WHEN d <= 365 THEN 'One Yr'
       WHEN d <= 730 THEN 'One+ Yr' WHEN d <= 1095 THEN 'Two+ Yr' ELSE 'Three+ Yr' END AS ageing_period,
  CASE WHEN d <= 90 THEN 1 WHEN d <= 180 THEN 2 WHEN d <= 365 THEN 3
       WHEN d <= 730 THEN 4 WHEN d <= 1095 THEN 5 ELSE 6 END AS bucket_rank,
  count(*) AS n
FROM a LEFT JOIN hits h ON h.company_id = a.company_id AND h.country_code = a.country_code
  AND h.servicing_org_level_code = a.servicing_org_level_code
  AND h.equipment_category IS NOT DISTINCT FROM a.equipment_category
  AND h.equipment_type IS NOT DISTINCT FROM a.equipment_type
GROUP BY ALL
