-- Leads and opportunities of all years, wins and losses of the current year,
-- per location (one row per call and equipment match), with the win rate.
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
g AS (
  SELECT company_id, country_code, company_location_code,
    sum(CASE WHEN is_lead THEN 1 ELSE 0 END) AS leads, sum(CASE WHEN is_opp THEN 1 ELSE 0 END) AS opportunities,
    sum(CASE WHEN is_won THEN 1 ELSE 0 END) AS wins, sum(CASE WHEN is_lost THEN 1 ELSE 0 END) AS losses
  FROM flags GROUP BY ALL
)
SELECT company_id, country_code, company_location_code, CAST(leads AS BIGINT) AS leads,
  CAST(opportunities AS BIGINT) AS opportunities, CAST(wins AS BIGINT) AS wins, CAST(losses AS BIGINT) AS losses,
  CASE WHEN wins + losses > 0 THEN round(wins / (wins + losses), 4) END AS win_rate
FROM g
