-- Whether each machine has an 'IW' contract in force at 2026-06-30 12:00.
WITH k AS (SELECT DISTINCT company_id, country_code, asset_id FROM asset_master WHERE asset_id IS NOT NULL),
f AS (
  SELECT company_id, country_code, asset_id, count(DISTINCT contract_no) AS n, max(effective_to_date) AS until
  FROM asset_service_contract
  WHERE contract_type = 'IW' AND effective_from_date <= TIMESTAMP '2026-06-30 12:00:00'
    AND effective_to_date >= TIMESTAMP '2026-06-30 12:00:00'
  GROUP BY ALL
)
SELECT k.company_id, k.country_code, k.asset_id, f.n IS NOT NULL AS in_warranty,
  coalesce(f.n, 0) AS n_in_force, f.until AS covered_until
FROM k LEFT JOIN f USING (company_id, country_code, asset_id)
