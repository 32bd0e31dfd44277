-- Machines, warranty cover, leads, quotes and wins of each machine owner, with one contact.
WITH machines AS (SELECT DISTINCT * FROM asset_master WHERE customer_id IS NOT NULL),
covered AS (SELECT DISTINCT company_id, country_code, asset_id FROM asset_service_contract
  WHERE contract_type = 'IW' AND TIMESTAMP '2026-06-30 12:00:00' BETWEEN effective_from_date AND effective_to_date),
base AS (
  SELECT m.company_id, m.country_code, m.customer_id, count(*) AS machines, count(c.asset_id) AS in_warranty,
    max(lastcheck_date) AS last_check
  FROM machines m LEFT JOIN covered c
    ON c.company_id = m.company_id AND c.country_code = m.country_code AND c.asset_id = m.asset_id
  GROUP BY ALL),
sales AS (
  SELECT m.company_id, m.country_code, m.customer_id,
    count(*) FILTER (call_status IN ('O', 'A', 'I', 'QG')) AS leads,
    count(*) FILTER (call_status = 'QS') AS quotes,
    sum(proforma_net_amount) FILTER (call_status = 'QS') AS quoted_amount,
    count(*) FILTER (call_status = 'CO' AND won_lost_indicator = '1') AS wins,
    sum(charges_net_amount) FILTER (call_status = 'CO' AND won_lost_indicator = '1') AS won_amount
  FROM (SELECT DISTINCT * FROM call_register WHERE organogram_level_no = 4 AND call_category = 'PE') c
  JOIN machines m ON c.company_id = m.company_id AND c.country_code = m.country_code AND c.asset_id = m.asset_id
  GROUP BY ALL),
contacts AS (
  SELECT company_id, country_code, customer_id, customer_name, contact_person_1_mobile_no
  FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY company_id, country_code, customer_id
    ORDER BY customer_name IS NULL, contact_person_1_mobile_no IS NULL, customer_name,
      contact_person_1_mobile_no) = 1)
SELECT b.company_id, b.country_code, b.customer_id, customer_name, contact_person_1_mobile_no, machines,
  in_warranty, last_check, coalesce(leads, 0) AS leads, coalesce(quotes, 0) AS quotes,
  coalesce(quoted_amount, 0) AS quoted_amount, coalesce(wins, 0) AS wins, coalesce(won_amount, 0) AS won_amount
FROM base b LEFT JOIN sales s ON s.company_id = b.company_id AND s.country_code = b.country_code
  AND s.customer_id = b.customer_id
LEFT JOIN contacts k ON k.company_id = b.company_id AND k.country_code = b.country_code
  AND k.customer_id = b.customer_id
