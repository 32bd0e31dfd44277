-- Calls whose warranty flag disagrees with the contracts in force when they were created.
SELECT company_id, country_code, call_ref_no, asset_id, organogram_level_code, created_on_date,
  asset_in_warranty_ind, contract_no IS NOT NULL AS covered, contract_no, charges_net_amount
FROM (
  SELECT *, (SELECT min(contract_no) FROM asset_service_contract s
    WHERE s.company_id = c.company_id AND s.country_code = c.country_code AND s.asset_id = c.asset_id
      AND contract_type = 'IW'
      AND c.created_on_date BETWEEN effective_from_date AND effective_to_date) AS contract_no
  FROM (SELECT DISTINCT * FROM call_register) c
  WHERE EXISTS (SELECT 1 FROM asset_master a WHERE a.company_id = c.company_id
    AND a.country_code = c.country_code AND a.asset_id = c.asset_id))
WHERE coalesce(asset_in_warranty_ind, false) <> (contract_no IS NOT NULL)
