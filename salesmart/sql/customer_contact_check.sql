-- Customers with several distinct rows (DUPLICATE) or without a row that has
-- both a name and a number (MISSING_CONTACT), with their machine count.
WITH r AS (SELECT DISTINCT * FROM customer_master),
per AS (
  SELECT company_id, country_code, customer_id, count(*) AS n_rows,
    count(DISTINCT customer_name) AS n_names, count(DISTINCT contact_person_1_mobile_no) AS n_numbers,
    max(CASE WHEN customer_name IS NOT NULL AND contact_person_1_mobile_no IS NOT NULL THEN 1 ELSE 0 END) AS complete
  FROM r GROUP BY ALL
),
a AS (SELECT company_id, country_code, customer_id, count(DISTINCT asset_id) AS n_assets
      FROM asset_master WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT p.company_id, p.country_code, p.customer_id, n_rows, n_names, n_numbers, coalesce(a.n_assets, 0) AS n_assets,
  CASE WHEN n_rows > 1 THEN 'DUPLICATE' ELSE 'MISSING_CONTACT' END AS problem
FROM per p LEFT JOIN a USING (company_id, country_code, customer_id)
WHERE n_rows > 1 OR complete = 0
