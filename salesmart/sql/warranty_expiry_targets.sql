-- Installed machines whose in-force 'IW' cover ends by 2026-09-28 12:00
-- (90 days after the reporting time), with one customer contact each.
WITH f AS (
  SELECT company_id, country_code, asset_id, max(effective_to_date) AS covered_until
  FROM asset_service_contract
  WHERE contract_type = 'IW' AND effective_from_date <= TIMESTAMP '2026-06-30 12:00:00'
    AND effective_to_date >= TIMESTAMP '2026-06-30 12:00:00'
  GROUP BY ALL
),
c AS (
  SELECT company_id, country_code, customer_id, arg_min((customer_name, contact_person_1_mobile_no),
      (customer_name IS NULL, contact_person_1_mobile_no IS NULL, coalesce(customer_name, ''), coalesce(contact_person_1_mobile_no, ''))) AS pick
  FROM (SELECT DISTINCT * FROM customer_master) GROUP BY ALL
)
SELECT a.company_id, a.country_code, a.asset_id, a.servicing_org_level_code, a.customer_id, f.covered_until,
  CAST(date_diff('day', DATE '2026-06-30', CAST(f.covered_until AS DATE)) AS INTEGER) AS days_left,
  c.pick[1] AS customer_name, c.pick[2] AS contact_person_1_mobile_no
FROM (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL) a
JOIN f ON f.company_id = a.company_id AND f.country_code = a.country_code AND f.asset_id = a.asset_id
LEFT JOIN c ON c.company_id = a.company_id AND c.country_code = a.country_code AND c.customer_id = a.customer_id
WHERE f.covered_until <= TIMESTAMP '2026-09-28 12:00:00'
