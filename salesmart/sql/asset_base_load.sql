-- Distinct machines with a machine id and their number of distinct 'IW' contracts.
WITH a AS (SELECT DISTINCT * FROM asset_master WHERE asset_id IS NOT NULL),
iw AS (SELECT company_id, country_code, asset_id, count(*) AS n
       FROM (SELECT DISTINCT * FROM asset_service_contract) WHERE contract_type = 'IW' GROUP BY ALL)
SELECT a.company_id, a.country_code, a.asset_id, a.equipment_id, a.customer_id, a.servicing_org_level_no,
  a.servicing_org_level_code, a.installation_date, a.lastcheck_date, a.lastcheck_value, coalesce(iw.n, 0) AS iw_contracts
FROM a LEFT JOIN iw USING (company_id, country_code, asset_id)
