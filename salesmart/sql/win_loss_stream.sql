-- Won and lost dealer-level sales calls per dealer and creation month.
SELECT company_id, country_code, organogram_level_code, strftime(created_on_date, '%Y-%m') AS month,
  CAST(sum(CASE WHEN won_lost_indicator = '1' THEN 1 ELSE 0 END) AS BIGINT) AS won,
  CAST(sum(CASE WHEN won_lost_indicator = '0' THEN 1 ELSE 0 END) AS BIGINT) AS lost
FROM (SELECT DISTINCT * FROM call_register)
WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator IN ('1', '0')
GROUP BY ALL
