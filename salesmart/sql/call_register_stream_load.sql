-- Distinct call rows that name a tenant and a call number.
SELECT DISTINCT * FROM call_register
WHERE company_id IS NOT NULL AND trim(company_id) <> '' AND country_code IS NOT NULL AND trim(country_code) <> ''
  AND call_ref_no IS NOT NULL AND trim(call_ref_no) <> ''
