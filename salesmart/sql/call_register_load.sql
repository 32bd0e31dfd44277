-- Distinct call rows that name a tenant and a call number, flagged when
-- another kept row shares the tenant and call number.
WITH good AS (
  SELECT DISTINCT * FROM call_register
  WHERE company_id IS NOT NULL AND trim(company_id) <> '' AND country_code IS NOT NULL AND trim(country_code) <> ''
    AND call_ref_no IS NOT NULL AND trim(call_ref_no) <> ''
)
SELECT *, count(*) OVER (PARTITION BY company_id, country_code, call_ref_no) > 1 AS dup_key FROM good
