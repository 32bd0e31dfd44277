-- Installed machines per dealer location (smallest of the dealer's locations,
-- NULL left out), servicing dealer, warranty in force, type and ageing bucket.
WITH cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
loc AS (SELECT company_id, country_code, dealer_id, min(company_location_code) AS loc
        FROM dealer_company_location_mapping GROUP BY ALL),
iw AS (SELECT DISTINCT company_id, country_code, asset_id FROM asset_service_contract
       WHERE contract_type = 'IW' AND effective_from_date <= TIMESTAMP '2026-06-30 12:00:00'
         AND effective_to_date >= TIMESTAMP '2026-06-30 12:00:00'),
a AS (
  SELECT a.company_id, a.country_code, a.servicing_org_level_code, e.equipment_type, l.loc,
    CASE WHEN iw.asset_id IS NOT NULL THEN '1' ELSE '0' END AS flag,
    CAST(date_diff('day', CAST(coalesce(a.lastcheck_date, a.installation_date) AS DATE), DATE '2026-06-30') AS INTEGER) AS d
  FROM (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL) a
  JOIN equipment e ON e.company_id = a.company_id AND e.country_code = a.country_code AND e.equipment_id = a.equipment_id
  LEFT JOIN loc l ON l.company_id = a.company_id AND l.country_code = a.country_code AND l.dealer_id = a.servicing_org_level_code
  LEFT JOIN iw ON iw.company_id = a.company_id AND iw.country_code = a.country_code AND iw.asset_id = a.asset_id
  WHERE coalesce(e.equipment_category, '') IN (SELECT v FROM cats WHERE cats.company_id = a.company_id AND cats.country_code = a.country_code)
    AND coalesce(e.equipment_type, '') IN (SELECT v FROM types WHERE types.company_id = a.company_id AND types.country_code = a.country_code)
),
modes AS (
  SELECT company_id, country_code, 'company_location' AS summary_by, loc AS group_value FROM a WHERE loc IS NOT NULL
  UNION ALL SELECT company_id, country_code, 'org_lvl_code', servicing_org_level_code FROM a
  UNION ALL SELECT company_id, country_code, 'asset_status', flag FROM a
  UNION ALL SELECT company_id, country_code, 'equipment_type', equipment_type FROM a
  UNION ALL SELECT company_id, country_code, 'ageing_period',
    CASE WHEN d <= 90 THEN 'Three Mo' WHEN d <= 180 THEN 'Six Mo' WHEN d <= 365 THEN 'One Yr'
         WHEN d <= 730 THEN 'One+ Yr' WHEN d <= 1095 THEN 'Two+ Yr' ELSE 'Three+ Yr' END FROM a
)
SELECT company_id, country_code, summary_by, group_value,
  CASE WHEN summary_by = 'asset_status' THEN CASE WHEN group_value = '1' THEN 'In-Warranty' ELSE 'Out of Warranty' END
       ELSE group_value END AS summary_name,
  count(*) AS value
FROM modes GROUP BY company_id, country_code, summary_by, group_value
