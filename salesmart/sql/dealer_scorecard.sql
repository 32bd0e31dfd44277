-- Per dealer: leads, opportunities, wins, won value in thousands, losses,
-- installed machines and machines unchecked for over three years.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE (organogram_level_no = 4 AND call_category = 'PE' AND call_status IN ('O', 'A', 'I', 'QG') AND equipment_id IS NOT NULL) OR (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'QS' AND equipment_id IS NOT NULL) OR (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator = '1' AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00') OR (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator = '0' AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00')),
cats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v
         FROM category_type_link WHERE link_type = 'EC'),
types AS (SELECT DISTINCT company_id, country_code, type_code_value AS v
          FROM category_type_link WHERE link_type = 'EC'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c
  LEFT JOIN equipment e
    ON e.equipment_id = c.equipment_id
   AND coalesce(e.equipment_category, '') IN
       (SELECT v FROM cats WHERE cats.company_id = c.company_id AND cats.country_code = c.country_code)
   AND coalesce(e.equipment_type, '') IN
       (SELECT v FROM types WHERE types.company_id = c.company_id AND types.country_code = c.country_code)
),
flags AS (
  SELECT *,
    (organogram_level_no = 4 AND call_category = 'PE' AND call_status IN ('O', 'A', 'I', 'QG') AND equipment_id IS NOT NULL) AS is_lead,
    (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'QS' AND equipment_id IS NOT NULL) AS is_opp,
    (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator = '1' AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00') AS is_won,
    (organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator = '0' AND call_type IS NOT NULL AND call_type <> 'FCLOSURE' AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00') AS is_lost
  FROM rows_
),
acats AS (SELECT DISTINCT company_id, country_code, category_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
atypes AS (SELECT DISTINCT company_id, country_code, type_code_value AS v FROM category_type_link WHERE link_type = 'EC'),
a AS (
  SELECT a.*, CAST(date_diff('day', CAST(coalesce(a.lastcheck_date, a.installation_date) AS DATE), DATE '2026-06-30') AS INTEGER) AS d
  FROM (SELECT DISTINCT * FROM asset_master WHERE installation_date IS NOT NULL) a
  JOIN equipment e ON e.company_id = a.company_id AND e.country_code = a.country_code AND e.equipment_id = a.equipment_id
  WHERE coalesce(e.equipment_category, '') IN (SELECT v FROM acats cats WHERE cats.company_id = a.company_id AND cats.country_code = a.country_code)
    AND coalesce(e.equipment_type, '') IN (SELECT v FROM atypes types WHERE types.company_id = a.company_id AND types.country_code = a.country_code)
),
calls_g AS (
  SELECT company_id, country_code, organogram_level_code AS dealer,
    sum(CASE WHEN is_lead THEN 1 ELSE 0 END) AS leads, sum(CASE WHEN is_opp THEN 1 ELSE 0 END) AS opportunities,
    sum(CASE WHEN is_won THEN 1 ELSE 0 END) AS wins,
    sum(CASE WHEN is_won THEN coalesce(charges_net_amount, 0) END) AS won_sum,
    sum(CASE WHEN is_lost THEN 1 ELSE 0 END) AS losses
  FROM flags GROUP BY ALL
),
mach AS (
  SELECT company_id, country_code, servicing_org_level_code AS dealer, count(*) AS machines,
    sum(CASE WHEN d > 1095 THEN 1 ELSE 0 END) AS three_plus
  FROM a GROUP BY ALL
),
u AS (
  SELECT company_id, country_code, dealer, leads, opportunities, wins, won_sum, losses, 0 AS machines, 0 AS three_plus FROM calls_g
  UNION ALL
  SELECT company_id, country_code, dealer, 0, 0, 0, NULL, 0, machines, three_plus FROM mach
)
SELECT company_id, country_code, dealer, CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(opportunities) AS BIGINT) AS opportunities,
  CAST(sum(wins) AS BIGINT) AS wins,
  coalesce(CAST(CAST(sum(won_sum) * 10000 AS HUGEINT) // 10000000 AS BIGINT), 0) AS win_value_k,
  CAST(sum(losses) AS BIGINT) AS losses, CAST(sum(machines) AS BIGINT) AS machines,
  CAST(sum(three_plus) AS BIGINT) AS machines_three_plus
FROM u GROUP BY company_id, country_code, dealer
