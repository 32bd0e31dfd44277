-- Each dealer with its smallest location and its number of distinct locations.
SELECT company_id, country_code, dealer_id, min(company_location_code) AS company_location_code,
  count(DISTINCT company_location_code) AS n_locations
FROM (SELECT DISTINCT * FROM dealer_company_location_mapping)
GROUP BY company_id, country_code, dealer_id
