-- Current-year wins and losses per equipment type (any tenant's equipment
-- row, no reportable sets) and the win rate.
WITH calls AS (SELECT DISTINCT * FROM call_register
  WHERE organogram_level_no = 4 AND call_category = 'PE' AND call_status = 'CO' AND won_lost_indicator IN ('1', '0') AND equipment_id IS NOT NULL AND created_on_date >= TIMESTAMP '2026-01-01 00:00:00' AND created_on_date < TIMESTAMP '2027-01-01 00:00:00'),
rows_ AS (
  SELECT c.*, coalesce(e.equipment_type, 'ZZZ') AS eq_type
  FROM calls c LEFT JOIN equipment e ON e.equipment_id = c.equipment_id
),
g AS (SELECT company_id, country_code, eq_type AS equipment_type,
        sum(CASE WHEN won_lost_indicator = '1' THEN 1 ELSE 0 END) AS won,
        sum(CASE WHEN won_lost_indicator = '1' THEN 0 ELSE 1 END) AS lost
      FROM rows_ GROUP BY ALL)
SELECT company_id, country_code, equipment_type, CAST(won AS BIGINT) AS won, CAST(lost AS BIGINT) AS lost,
  CASE WHEN won + lost > 0 THEN round(won / (won + lost), 4) END AS win_rate
FROM g
