-- One customer name and number per distinct machine row, taken together from
-- the customer's distinct rows, preferring rows with a name, then with a number.
WITH c AS (
  SELECT company_id, country_code, customer_id,
    arg_min((customer_name, contact_person_1_mobile_no),
      (customer_name IS NULL, contact_person_1_mobile_no IS NULL, coalesce(customer_name, ''), coalesce(contact_person_1_mobile_no, ''))) AS pick, count(*) AS n
  FROM (SELECT DISTINCT * FROM customer_master) GROUP BY ALL
)
SELECT a.company_id, a.country_code, a.asset_id, a.customer_id,
  c.pick[1] AS customer_name, c.pick[2] AS contact_person_1_mobile_no, coalesce(c.n, 0) AS n_candidates
FROM (SELECT DISTINCT * FROM asset_master) a
LEFT JOIN c ON c.company_id = a.company_id AND c.country_code = a.country_code AND c.customer_id = a.customer_id
