-- Leads of each creation month and location that were ever quoted, won and lost.
WITH calls AS (SELECT row_number() OVER () AS id, * FROM (
  SELECT DISTINCT * FROM call_register WHERE organogram_level_no = 4 AND call_category = 'PE')),
states AS (
  SELECT id, call_status, won_lost_indicator FROM calls
  UNION ALL
  SELECT id, h.call_status, h.won_lost_indicator FROM calls c JOIN call_status_history h
    ON h.company_id = c.company_id AND h.country_code = c.country_code AND h.call_ref_no = c.call_ref_no
  WHERE trim(c.call_ref_no) <> ''),
passed AS (
  SELECT id, coalesce(bool_or(call_status IN ('O', 'A', 'I', 'QG')), false) AS lead,
    coalesce(bool_or(call_status = 'QS'), false) AS quoted,
    coalesce(bool_or(call_status = 'CO' AND won_lost_indicator = '1'), false) AS won,
    coalesce(bool_or(call_status = 'CO' AND won_lost_indicator = '0'), false) AS lost
  FROM states GROUP BY id)
SELECT company_id, country_code, company_location_code, strftime(created_on_date, '%Y-%m') AS month,
  count(*) AS leads, count(*) FILTER (quoted) AS quoted, count(*) FILTER (won) AS won,
  count(*) FILTER (lost) AS lost, count(*) FILTER (quoted) / count(*) AS quoted_share,
  count(*) FILTER (won) / count(*) AS won_share, count(*) FILTER (lost) / count(*) AS lost_share
FROM calls JOIN passed USING (id) WHERE lead
GROUP BY ALL
